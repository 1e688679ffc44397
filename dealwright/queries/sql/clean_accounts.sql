SELECT * REPLACE (
        regexp_replace(account_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_name,
        lower(regexp_replace(domain, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS domain,
        coalesce(industry, 'Unknown') AS industry,
        CASE
            WHEN size_band IS NOT NULL THEN size_band
            WHEN employee_count IS NULL THEN 'Unknown'
            WHEN employee_count < 200 THEN 'SMB'
            WHEN employee_count < 2000 THEN 'Mid-Market'
            ELSE 'Enterprise'
        END AS size_band
    ),
    (SELECT min(closed_at)::DATE FROM deals WHERE is_won AND deals.account_id = accounts.account_id) AS customer_since,
    EXISTS (FROM deals WHERE is_won AND closed_at IS NOT NULL AND deals.account_id = accounts.account_id) AS is_customer
FROM accounts
