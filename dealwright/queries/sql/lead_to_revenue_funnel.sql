-- uses: clean_deals
WITH followed AS (
    SELECT leads.*, created_at::DATE AS created_date, contact.*,
        status = 'Converted'
            AND lead_id = min(lead_id) OVER (PARTITION BY status, converted_deal_id) AS owns_its_deal
    FROM leads,
    LATERAL (
        SELECT min(activity_at::DATE) FILTER (direction = 'outbound') AS first_touch,
            bool_or(direction = 'inbound' OR outcome IN ('connected', 'held')) AS has_responded
        FROM activities
        WHERE activities.lead_id = leads.lead_id
            AND activity_at::DATE BETWEEN leads.created_at::DATE AND (FROM export_info)
    ) AS contact
)
SELECT strftime(followed.created_date, '%Y-%m') AS month, followed.source, count(*) AS leads,
    count(first_touch) AS touched_leads, count(*) FILTER (has_responded) AS responding_leads,
    count(*) FILTER (status = 'Converted') AS converted_leads, count(deal_id) AS won_deals,
    coalesce(sum(amount_usd), 0) AS won_usd, won_usd / count(*) AS revenue_per_lead_usd,
    median(first_touch - followed.created_date) AS median_days_to_touch,
    median(closed_date - followed.created_date) AS median_days_to_win
FROM followed
LEFT JOIN (FROM clean_deals WHERE is_won) ON deal_id = if(owns_its_deal, converted_deal_id, NULL)
GROUP BY 1, 2
