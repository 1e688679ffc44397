-- uses: deal_training_labels
SELECT 'train' AS split, snapshot_date, deal_id, snapshot_date - days_since_created::INTEGER AS created_date,
    if(outcome_is_won AND outcome_closed_date <= cutoff, 1, 0) AS label,
    1 / count(*) OVER (PARTITION BY deal_id) AS weight
FROM deal_daily_snapshots, (SELECT data_through - 90 AS cutoff FROM export_info)
WHERE snapshot_date <= cutoff AND created_date <= cutoff - 200
UNION ALL
SELECT 'test', * FROM deal_training_labels WHERE (FROM export_info) - created_date BETWEEN 200 AND 289
