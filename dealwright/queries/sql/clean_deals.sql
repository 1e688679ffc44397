-- uses: stages, contact_master_map, clean_activities, clean_deal_history
SELECT deal_id, deal_name, account_id,
    (SELECT master_contact_id FROM contact_master_map WHERE contact_id = deals.primary_contact_id)
        AS primary_contact_id,
    lead_id, owner_rep_id, deal_type,
    coalesce(source, if(deal_type = 'Expansion', 'existing_customer', 'unknown')) AS source,
    product_tier, stage, stage_order, amount_usd, probability_pct, expected_close_date,
    created_at, created_at::DATE AS created_date, stage_changed_at, closed_at, closed_at::DATE AS closed_date,
    deals.is_closed, is_won,
    if(deals.is_closed AND NOT is_won, coalesce(lost_reason, 'Not specified'), NULL) AS lost_reason,
    pushed.*, engaged.*,
    NOT deals.is_closed AND expected_close_date < (FROM export_info) AS is_close_date_past
FROM deals JOIN stages USING (stage),
LATERAL (
    SELECT count(*) AS close_date_pushes FROM clean_deal_history
    WHERE clean_deal_history.deal_id = deals.deal_id AND change_type = 'close_date_change'
) AS pushed,
LATERAL (
    SELECT max(activity_date) AS last_activity_date,
        max(if(is_buyer_response, activity_date, NULL)) AS last_buyer_response_date
    FROM clean_activities WHERE clean_activities.deal_id = deals.deal_id
) AS engaged
