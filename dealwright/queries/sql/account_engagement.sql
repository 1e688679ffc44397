-- uses: clean_activities
SELECT account_id, count(*) FILTER (activity_date > data_through - 90) AS activities_90d,
    count(*) FILTER (is_buyer_response AND activity_date > data_through - 90) AS buyer_responses_90d,
    max(activity_date) AS last_activity_date, max(activity_date) FILTER (is_buyer_response) AS last_buyer_response_date
FROM export_info, clean_activities SEMI JOIN accounts USING (account_id)
GROUP BY account_id
