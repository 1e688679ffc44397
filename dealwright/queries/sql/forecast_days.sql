-- uses: deal_daily_snapshots
WITH frame AS (
    SELECT horizon_days, data_through, (SELECT min(snapshot_date) FROM deal_daily_snapshots) AS history_start
    FROM export_info, (VALUES (30), (90)) AS horizons(horizon_days)
)
SELECT horizon_days, data_through AS forecast_date, history_start FROM frame
UNION ALL
SELECT horizon_days,
    history_start + unnest(range(180 + horizon_days, data_through - history_start - horizon_days + 1, 14))::INTEGER,
    history_start
FROM frame
