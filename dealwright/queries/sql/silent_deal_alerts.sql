-- uses: deal_daily_engagement
SELECT deal_id, snapshot_date - 21 AS silent_since, snapshot_date AS alert_date,
    min(snapshot_date) FILTER (days_since_buyer_response = 0)
        OVER (PARTITION BY deal_id ORDER BY snapshot_date DESC) AS ended_on
FROM deal_daily_engagement JOIN deal_open_days USING (deal_id, snapshot_date)
QUALIFY coalesce(days_since_buyer_response, snapshot_date - created_date) = 21
