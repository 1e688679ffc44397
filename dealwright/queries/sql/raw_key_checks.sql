WITH keys(table_name, key_column, ids) AS (
    SELECT 'sales_reps', 'rep_id', list(rep_id) FROM sales_reps
    UNION ALL SELECT 'accounts', 'account_id', list(account_id) FROM accounts
    UNION ALL SELECT 'contacts', 'contact_id', list(contact_id) FROM contacts
    UNION ALL SELECT 'leads', 'lead_id', list(lead_id) FROM leads
    UNION ALL SELECT 'deals', 'deal_id', list(deal_id) FROM deals
    UNION ALL SELECT 'deal_stage_history', 'history_id', list(history_id) FROM deal_stage_history
    UNION ALL SELECT 'activities', 'activity_id', list(activity_id) FROM activities
)
SELECT table_name, key_column, coalesce(len(ids), 0) AS row_count,
    coalesce(list_unique(ids), 0)::BIGINT AS distinct_keys, row_count - coalesce(list_count(ids), 0) AS null_keys,
    row_count - distinct_keys + null_keys AS bad_rows, bad_rows = 0 AS passed
FROM keys
