-- uses: deal_daily_snapshots
SELECT horizon_days, snapshot_date, deal_id,
    if(outcome_is_won AND outcome_closed_date <= snapshot_date + horizon_days, 1, 0) AS label
FROM deal_daily_snapshots, export_info, (VALUES (30), (90)) AS horizons(horizon_days)
WHERE snapshot_date <= data_through - horizon_days
