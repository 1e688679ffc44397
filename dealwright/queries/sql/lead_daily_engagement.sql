-- uses: clean_activities
WITH days AS (
    SELECT lead_id, created_at::DATE AS created_date,
        if(status IN ('New', 'Working'), data_through + 1, status_changed_at::DATE) AS end_date,
        created_date + unnest(range(end_date - created_date))::INTEGER AS snapshot_date
    FROM leads, export_info
),
seen AS (
    SELECT snapshot_date, days.lead_id, snapshot_date - activity_date AS ago, is_buyer_response,
        direction = 'outbound' AS is_touch, activity_type = 'meeting' AND outcome = 'held' AS is_meeting
    FROM days
    LEFT JOIN clean_activities ON clean_activities.lead_id = days.lead_id
        AND activity_date BETWEEN created_date AND snapshot_date
)
SELECT snapshot_date, lead_id,
    count(ago) FILTER (is_touch)::INTEGER AS touches_total,
    count(ago) FILTER (is_buyer_response)::INTEGER AS buyer_responses_total,
    count(ago) FILTER (is_buyer_response AND ago < 7)::INTEGER AS buyer_responses_7d,
    count(ago) FILTER (is_meeting)::INTEGER AS meetings_total,
    min(ago) FILTER (is_touch) AS days_since_last_touch,
    min(ago) FILTER (is_buyer_response) AS days_since_buyer_response
FROM seen
GROUP BY snapshot_date, lead_id
