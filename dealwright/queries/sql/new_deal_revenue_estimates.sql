-- uses: forecast_days
WITH periods AS (
    SELECT horizon_days, forecast_date, forecast_date - horizon_days - back::INTEGER AS period_start
    FROM forecast_days, range(0, 181, 7) AS steps(back)
    WHERE period_start >= history_start + 120
),
measured AS (
    SELECT *,
        (
            SELECT sum(amount_usd) FROM clean_deals
            WHERE is_won AND created_date > period_start AND closed_date - period_start BETWEEN 1 AND horizon_days
        ) AS won,
        (SELECT count(*) FROM leads WHERE created_at::DATE - period_start BETWEEN 1 AND horizon_days) AS arrived
    FROM periods
),
totals AS (
    SELECT horizon_days, forecast_date, count(period_start)::INTEGER AS periods, coalesce(sum(won), 0) AS won_usd,
        coalesce(sum(arrived), 0)::BIGINT AS period_leads,
        (SELECT count(*) FROM leads WHERE forecast_date - created_at::DATE BETWEEN 0 AND horizon_days - 1)
            AS recent_leads
    FROM forecast_days LEFT JOIN measured USING (horizon_days, forecast_date)
    GROUP BY horizon_days, forecast_date
)
SELECT *, if(period_leads = 0, 0, won_usd / period_leads * recent_leads) AS new_deals_usd FROM totals
