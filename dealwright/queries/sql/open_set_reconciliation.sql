-- uses: clean_deals, clean_leads, deal_daily_snapshots, lead_daily_snapshots
WITH views(side, object_type, object_id, state) AS (
    SELECT 'record', 'deal', deal_id, (stage, amount_usd, expected_close_date) FROM clean_deals WHERE NOT is_closed
    UNION ALL SELECT 'record', 'lead', lead_id, NULL FROM clean_leads WHERE is_open
    UNION ALL SELECT 'snapshot', 'deal', deal_id, (stage, amount_usd, expected_close_date)
        FROM deal_daily_snapshots WHERE snapshot_date = (FROM export_info)
    UNION ALL SELECT 'snapshot', 'lead', lead_id, NULL
        FROM lead_daily_snapshots WHERE snapshot_date = (FROM export_info)
)
SELECT object_type, object_id,
    CASE WHEN count(*) = 2 THEN 'differs' WHEN min(side) = 'record' THEN 'no_snapshot' ELSE 'not_open' END AS problem
FROM views
GROUP BY object_type, object_id
HAVING count(*) = 1 OR count(DISTINCT state) = 2
