-- uses: clean_reps, clean_contacts, change_log_reconciliation, open_set_reconciliation
WITH keys(parent, id) AS (
    SELECT 'sales_reps', rep_id FROM clean_reps
    UNION ALL SELECT 'accounts', account_id FROM clean_accounts
    UNION ALL SELECT 'contacts', contact_id FROM clean_contacts
    UNION ALL SELECT 'leads', lead_id FROM clean_leads
    UNION ALL SELECT 'deals', deal_id FROM clean_deals
    UNION ALL SELECT 'deal_stage_history', history_id FROM clean_deal_history
    UNION ALL SELECT 'activities', activity_id FROM clean_activities
),
tables(name) AS (
    VALUES ('sales_reps'), ('accounts'), ('contacts'), ('leads'), ('deals'), ('deal_stage_history'), ('activities')
),
pointers(name, parent, id) AS (
    SELECT 'contacts.account_id', 'accounts', account_id FROM clean_contacts
    UNION ALL SELECT 'leads.account_id', 'accounts', account_id FROM clean_leads
    UNION ALL SELECT 'deals.account_id', 'accounts', account_id FROM clean_deals
    UNION ALL SELECT 'leads.contact_id', 'contacts', contact_id FROM clean_leads
    UNION ALL SELECT 'deals.primary_contact_id', 'contacts', primary_contact_id FROM clean_deals
    UNION ALL SELECT 'activities.contact_id', 'contacts', contact_id FROM clean_activities
    UNION ALL SELECT 'leads.converted_deal_id', 'deals', converted_deal_id FROM clean_leads
    UNION ALL SELECT 'activities.deal_id', 'deals', deal_id FROM clean_activities
    UNION ALL SELECT 'deal_stage_history.deal_id', 'deals', deal_id FROM clean_deal_history
    UNION ALL SELECT 'activities.lead_id', 'leads', lead_id FROM clean_activities
    UNION ALL SELECT 'deals.owner_rep_id', 'sales_reps', owner_rep_id FROM clean_deals
),
links(name) AS (
    VALUES ('contacts.account_id'), ('leads.account_id'), ('deals.account_id'), ('leads.contact_id'),
        ('deals.primary_contact_id'), ('activities.contact_id'), ('leads.converted_deal_id'), ('activities.deal_id'),
        ('deal_stage_history.deal_id'), ('activities.lead_id'), ('deals.owner_rep_id')
),
broken AS (SELECT name, id FROM pointers ANTI JOIN keys USING (parent, id) WHERE id IS NOT NULL),
dated(day) AS (
    SELECT activity_date FROM clean_activities
    UNION ALL SELECT change_date FROM clean_deal_history
    UNION ALL SELECT created_date FROM clean_leads
),
findings(check_name, bad_rows) AS (
    SELECT 'key:' || name, 2 * count(parent) - count(id) - count(DISTINCT id)
        FROM tables LEFT JOIN keys ON parent = name GROUP BY name
    UNION ALL SELECT 'link:' || name, count(id) FROM links LEFT JOIN broken USING (name) GROUP BY name
    UNION ALL SELECT 'future', count(*) FROM dated WHERE day > (FROM export_info)
    UNION ALL SELECT 'change_log', count(*) FROM change_log_reconciliation
    UNION ALL SELECT 'deal_snapshots_unique', coalesce(sum(copies - 1), 0)
        FROM (SELECT count(*) AS copies FROM deal_daily_snapshots GROUP BY deal_id, snapshot_date)
    UNION ALL SELECT 'lead_snapshots_unique', coalesce(sum(copies - 1), 0)
        FROM (SELECT count(*) AS copies FROM lead_daily_snapshots GROUP BY lead_id, snapshot_date)
    UNION ALL SELECT 'deal_snapshots_open', count(*) FROM deal_daily_snapshots
        WHERE stage_order = 6 OR snapshot_date >= least(outcome_closed_date, (FROM export_info) + 1)
    UNION ALL SELECT 'lead_snapshots_open', count(*) FROM lead_daily_snapshots
        WHERE snapshot_date >= least(outcome_resolved_date, (FROM export_info) + 1)
    UNION ALL SELECT 'deal_snapshots_latest', count(*) FROM open_set_reconciliation WHERE object_type = 'deal'
    UNION ALL SELECT 'lead_snapshots_latest', count(*) FROM open_set_reconciliation WHERE object_type = 'lead'
)
SELECT check_name, bad_rows::BIGINT AS bad_rows, bad_rows = 0 AS passed FROM findings
