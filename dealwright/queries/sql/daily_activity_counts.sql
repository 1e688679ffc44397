WITH per_object AS (
    SELECT 'lead' AS object_type, lead_id AS object_id, * FROM activities WHERE lead_id IS NOT NULL
    UNION SELECT 'deal', deal_id, * FROM activities WHERE deal_id IS NOT NULL
)
SELECT object_type, object_id, activity_at::DATE AS activity_date, count(*) AS activities,
    count(*) FILTER (direction = 'outbound') AS touches,
    count(*) FILTER (direction = 'inbound' OR outcome IN ('connected', 'held')) AS buyer_responses,
    count(*) FILTER (activity_type = 'meeting' AND outcome = 'held') AS meetings
FROM per_object
GROUP BY ALL
