-- uses: lead_daily_snapshots
SELECT snapshot_date, lead_id, snapshot_date - days_since_created::INTEGER AS created_date,
    if(outcome_converted AND outcome_resolved_date <= data_through, 1, 0) AS label,
    1 / count(*) OVER (PARTITION BY lead_id) AS weight
FROM lead_daily_snapshots, export_info
WHERE snapshot_date <= data_through AND (outcome_resolved_date <= data_through OR created_date <= data_through - 60)
