-- uses: briefing_store_read, deal_daily_snapshots
WITH facts AS (
    SELECT deal_id, snapshot_date, (
        stage, trunc(amount_usd), expected_close_date, owner_rep_id, close_date_pushes, is_close_date_past,
        [days_since_last_activity < edge FOR edge IN [7, 14, 30]],
        [days_since_buyer_response < edge FOR edge IN [7, 14, 30]]
    ) AS material
    FROM deal_daily_snapshots
)
SELECT today.deal_id, entry_id AS previous_entry_id, today.snapshot_date - generated_on AS age_days,
    CASE WHEN entry_id IS NULL THEN 'new' WHEN age_days >= 7 THEN 'expired'
        WHEN earlier.material IS DISTINCT FROM today.material THEN 'changed' ELSE 'keep' END AS decision
FROM facts AS today
LEFT JOIN briefing_store_read AS previous ON previous.deal_id = today.deal_id
LEFT JOIN facts AS earlier ON earlier.deal_id = today.deal_id AND earlier.snapshot_date = generated_on
WHERE today.snapshot_date = (FROM export_info)
