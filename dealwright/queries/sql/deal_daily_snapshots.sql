-- uses: clean_accounts, clean_deals, deal_daily_state, deal_daily_engagement
SELECT snapshot_date, deal_id, account_id, deal_type, source, product_tier, industry, size_band, region,
    state.* EXCLUDE (snapshot_date, deal_id, days_in_stage, days_to_expected_close, is_close_date_past),
    snapshot_date - created_date AS days_since_created,
    days_in_stage, days_to_expected_close, state.is_close_date_past,
    engaged.* EXCLUDE (snapshot_date, deal_id),
    is_closed AS outcome_is_closed, is_won AS outcome_is_won, closed_date AS outcome_closed_date,
    if(is_won, clean_deals.amount_usd, NULL) AS outcome_won_amount_usd,
    closed_date - snapshot_date AS outcome_days_until_close
FROM deal_daily_state AS state
JOIN deal_daily_engagement AS engaged USING (snapshot_date, deal_id)
JOIN clean_deals USING (deal_id)
JOIN clean_accounts USING (account_id)
