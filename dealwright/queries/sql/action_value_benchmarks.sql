-- uses: clean_accounts, clean_deals
WITH sized AS (SELECT clean_deals.*, size_band FROM clean_deals JOIN clean_accounts USING (account_id)),
first_deals AS (FROM sized WHERE deal_type = 'New Business'),
expansions AS (FROM sized WHERE deal_type = 'Expansion'),
figures AS (
    SELECT size_band,
        (SELECT avg(is_won::INTEGER) FROM first_deals WHERE created_date <= (FROM export_info) - 200)
            AS new_business_win_rate,
        (SELECT avg(is_won::INTEGER) FROM expansions WHERE is_closed) AS expansion_win_rate,
        (SELECT median(amount_usd) FROM first_deals WHERE is_won) AS new_business_median_usd,
        (SELECT median(amount_usd) FROM expansions WHERE is_won) AS expansion_median_usd,
        (SELECT median(amount_usd) FROM first_deals WHERE is_won AND size_band = bands.size_band) AS band_median
    FROM (SELECT DISTINCT size_band FROM clean_accounts) AS bands
)
SELECT * EXCLUDE (band_median), coalesce(band_median, new_business_median_usd) AS typical_first_deal_usd,
    expansion_median_usd * if(new_business_median_usd <> 0, typical_first_deal_usd / new_business_median_usd, 1)
        AS typical_expansion_usd
FROM figures
