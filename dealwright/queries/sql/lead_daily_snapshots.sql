-- uses: clean_accounts, clean_contacts, clean_leads, lead_daily_engagement
SELECT snapshot_date, lead_id, clean_leads.account_id, contact_id, source, industry, size_band, region, seniority,
    job_title IS NULL AS job_title_missing, (customer_since <= snapshot_date) IS TRUE AS is_existing_customer,
    snapshot_date - created_date AS days_since_created,
    engaged.* EXCLUDE (snapshot_date, lead_id),
    NOT is_open AS outcome_is_resolved, status = 'Converted' AS outcome_converted,
    if(is_open, NULL, status_changed_at::DATE) AS outcome_resolved_date
FROM lead_daily_engagement AS engaged
JOIN clean_leads USING (lead_id)
JOIN clean_accounts USING (account_id)
JOIN clean_contacts USING (contact_id)
