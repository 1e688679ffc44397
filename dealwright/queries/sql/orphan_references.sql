WITH pointers(child_table, child_column, child_id, parent_table, missing_id) AS (
    SELECT 'contacts', 'account_id', contact_id, 'accounts', account_id FROM contacts
    UNION SELECT 'leads', 'account_id', lead_id, 'accounts', account_id FROM leads
    UNION SELECT 'deals', 'account_id', deal_id, 'accounts', account_id FROM deals
    UNION SELECT 'leads', 'contact_id', lead_id, 'contacts', contact_id FROM leads
    UNION SELECT 'deals', 'primary_contact_id', deal_id, 'contacts', primary_contact_id FROM deals
    UNION SELECT 'activities', 'contact_id', activity_id, 'contacts', contact_id FROM activities
    UNION SELECT 'leads', 'converted_deal_id', lead_id, 'deals', converted_deal_id FROM leads
    UNION SELECT 'activities', 'deal_id', activity_id, 'deals', deal_id FROM activities
    UNION SELECT 'deal_stage_history', 'deal_id', history_id, 'deals', deal_id FROM deal_stage_history
    UNION SELECT 'activities', 'lead_id', activity_id, 'leads', lead_id FROM activities
    UNION SELECT 'deals', 'owner_rep_id', deal_id, 'sales_reps', owner_rep_id FROM deals
),
keys(parent_table, missing_id) AS (
    SELECT 'accounts', account_id FROM accounts
    UNION ALL SELECT 'contacts', contact_id FROM contacts
    UNION ALL SELECT 'deals', deal_id FROM deals
    UNION ALL SELECT 'leads', lead_id FROM leads
    UNION ALL SELECT 'sales_reps', rep_id FROM sales_reps
)
SELECT * FROM pointers ANTI JOIN keys USING (parent_table, missing_id) WHERE missing_id IS NOT NULL
