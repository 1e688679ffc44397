-- uses: deal_training_labels
SELECT stage, count(*) AS deal_days, count(DISTINCT deal_id) AS won_deals,
    quantile_cont(days_in_stage::DOUBLE, 0.9) AS stuck_after_days
FROM deal_daily_snapshots JOIN deal_training_labels USING (deal_id, snapshot_date)
WHERE label = 1 AND days_in_stage IS NOT NULL
GROUP BY stage
