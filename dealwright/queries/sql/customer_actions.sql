-- uses: action_value_benchmarks, deal_daily_snapshots
SELECT account_id, owner_rep_id, size_band, data_through - customer_since AS customer_days,
    if(customer_days < 90, 'onboarding', 'pitch_expansion') AS action,
    if(customer_days < 90, 'hygiene', 'revenue') AS category,
    if(customer_days < 90, 0, coalesce(expansion_win_rate * typical_expansion_usd, 0)) AS value_usd
FROM clean_accounts JOIN action_value_benchmarks USING (size_band), export_info
WHERE account_id IN (
    SELECT account_id FROM clean_deals WHERE is_won
    EXCEPT SELECT account_id FROM deal_daily_snapshots WHERE snapshot_date = (FROM export_info)
)
