-- uses: lead_training_labels
SELECT 'train' AS split, snapshot_date, lead_id, snapshot_date - days_since_created::INTEGER AS created_date,
    if(outcome_converted AND outcome_resolved_date <= cutoff, 1, 0) AS label,
    1 / count(*) OVER (PARTITION BY lead_id) AS weight
FROM lead_daily_snapshots, (SELECT data_through - 120 AS cutoff FROM export_info)
WHERE snapshot_date <= cutoff AND (outcome_resolved_date <= cutoff OR created_date <= cutoff - 60)
UNION ALL
SELECT 'test', * FROM lead_training_labels WHERE (FROM export_info) - created_date BETWEEN 60 AND 119
