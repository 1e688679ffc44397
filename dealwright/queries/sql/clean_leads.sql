-- uses: contact_master_map, clean_activities
SELECT lead_id, created_at, created_at::DATE AS created_date, source, master_contact_id AS contact_id, account_id,
    owner_rep_id, status, status_changed_at,
    if(status = 'Disqualified', coalesce(disqualify_reason, 'Not specified'), NULL) AS disqualify_reason,
    converted_deal_id, status IN ('New', 'Working') AS is_open, engaged.*,
    is_open AND (FROM export_info) - coalesce(last_activity_date, created_date) > 30 AS is_stale
FROM leads LEFT JOIN contact_master_map USING (contact_id),
LATERAL (
    SELECT count(*) AS activity_count, count(nullif(is_buyer_response, false)) AS buyer_responses,
        max(activity_date) AS last_activity_date
    FROM clean_activities WHERE clean_activities.lead_id = leads.lead_id
) AS engaged
