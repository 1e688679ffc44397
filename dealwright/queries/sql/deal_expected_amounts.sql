-- uses: forecast_days
WITH ratios AS (
    SELECT horizon_days, forecast_date,
        sum(coalesce(outcome_won_amount_usd, 0)) / nullif(sum(amount_usd), 0) AS amount_ratio
    FROM forecast_days JOIN deal_daily_snapshots ON snapshot_date <= forecast_date - horizon_days
    WHERE amount_usd IS NOT NULL AND outcome_is_won AND outcome_closed_date <= snapshot_date + horizon_days
    GROUP BY ALL
),
medians AS (
    SELECT horizon_days, forecast_date, product_tier, median(amount_usd) AS tier_median
    FROM forecast_days JOIN clean_deals ON is_won AND closed_date <= forecast_date
    GROUP BY ALL
)
SELECT horizon_days, forecast_date, deal_id, amount_ratio,
    CASE WHEN amount_usd * amount_ratio IS NOT NULL THEN 'ratio' WHEN tier_median IS NOT NULL THEN 'tier_median'
        ELSE 'none' END AS basis,
    coalesce(amount_usd * amount_ratio, tier_median, 0) AS expected_amount
FROM forecast_days JOIN deal_daily_snapshots ON snapshot_date = forecast_date
LEFT JOIN ratios USING (horizon_days, forecast_date)
LEFT JOIN medians USING (horizon_days, forecast_date, product_tier)
