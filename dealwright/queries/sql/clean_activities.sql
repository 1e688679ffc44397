-- uses: contact_master_map
SELECT DISTINCT activity_id, activity_at, activity_at::DATE AS activity_date, activity_type, direction, outcome,
    duration_min, rep_id, master_contact_id AS contact_id, account_id, lead_id, deal_id,
    direction = 'inbound' OR outcome IN ('connected', 'held') AS is_buyer_response
FROM activities LEFT JOIN contact_master_map USING (contact_id)
