-- uses: deal_daily_snapshots
SELECT snapshot_date, deal_id, snapshot_date - days_since_created::INTEGER AS created_date,
    if(outcome_is_won AND outcome_closed_date <= data_through, 1, 0) AS label,
    1 / count(*) OVER (PARTITION BY deal_id) AS weight
FROM deal_daily_snapshots, export_info
WHERE snapshot_date <= data_through AND created_date <= data_through - 200
