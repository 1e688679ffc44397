WITH pointers(child_table, child_column, child_id, rep_id) AS (
    SELECT 'accounts', 'owner_rep_id', account_id, owner_rep_id FROM accounts
    UNION SELECT 'leads', 'owner_rep_id', lead_id, owner_rep_id FROM leads
    UNION SELECT 'deals', 'owner_rep_id', deal_id, owner_rep_id FROM deals
    UNION SELECT 'deal_stage_history', 'owner_rep_id', history_id, owner_rep_id FROM deal_stage_history
    UNION SELECT 'activities', 'rep_id', activity_id, rep_id FROM activities
)
SELECT child_table, child_column, child_id, 'sales_reps' AS parent_table, rep_id AS missing_id
FROM pointers ANTI JOIN sales_reps USING (rep_id)
