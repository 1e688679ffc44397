-- uses: deal_open_days, clean_activities
WITH seen AS (
    SELECT snapshot_date, days.deal_id, snapshot_date - activity_date AS ago, is_buyer_response,
        activity_type = 'meeting' AND outcome = 'held' AS is_meeting
    FROM deal_open_days AS days
    LEFT JOIN clean_activities ON clean_activities.deal_id = days.deal_id
        AND activity_date BETWEEN created_date AND snapshot_date
)
SELECT snapshot_date, deal_id,
    count(ago) FILTER (ago < 7)::INTEGER AS activities_7d,
    count(ago) FILTER (ago < 30)::INTEGER AS activities_30d,
    count(ago)::INTEGER AS activities_total,
    count(ago) FILTER (is_buyer_response AND ago < 30)::INTEGER AS buyer_responses_30d,
    count(ago) FILTER (is_buyer_response)::INTEGER AS buyer_responses_total,
    count(ago) FILTER (is_meeting)::INTEGER AS meetings_total,
    min(ago) AS days_since_last_activity,
    min(ago) FILTER (is_buyer_response) AS days_since_buyer_response
FROM seen
GROUP BY snapshot_date, deal_id
