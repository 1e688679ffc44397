-- uses: clean_deals, clean_deal_history
WITH promises AS (
    SELECT deal_id, to_stage, expected_close_date AS promised_date FROM clean_deal_history
    WHERE to_stage IN ('Prospecting', 'Qualified', 'Demo', 'Proposal', 'Negotiation')
        AND changed_at::DATE <= (FROM export_info)
    QUALIFY row_number() OVER (PARTITION BY deal_id, to_stage ORDER BY history_id) = 1
)
SELECT to_stage AS stage, is_won, count(*) AS deals, avg((closed_date <= promised_date)::INT) AS on_time_share,
    median(closed_date - promised_date) AS median_days_late,
    quantile_cont(closed_date - promised_date, 0.9) AS p90_days_late
FROM promises JOIN clean_deals USING (deal_id)
WHERE is_closed AND closed_date <= (FROM export_info)
GROUP BY 1, 2
