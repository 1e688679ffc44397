-- uses: forecast_days
SELECT horizon_days, forecast_date, forecast_date + horizon_days AS window_end,
    (SELECT count(*) FROM deal_daily_snapshots WHERE snapshot_date = forecast_date) AS open_deals,
    coalesce((
        SELECT sum(amount_usd * probability_pct / 100) FROM deal_daily_snapshots
        WHERE snapshot_date = forecast_date AND days_to_expected_close BETWEEN 1 AND horizon_days
    ), 0) AS rep_weighted_usd,
    coalesce((
        SELECT sum(amount_usd) FROM clean_deals
        WHERE is_won AND forecast_date - closed_date BETWEEN 0 AND horizon_days - 1
    ), 0) AS run_rate_usd,
    if(forecast_date = (FROM export_info), NULL, coalesce((
        SELECT sum(amount_usd) FROM clean_deals WHERE is_won AND closed_date - forecast_date BETWEEN 1 AND horizon_days
    ), 0)) AS actual_usd
FROM forecast_days
