-- uses: clean_deals
WITH this_quarter AS (
    SELECT data_through AS today, date_trunc('quarter', data_through)::DATE AS first_day,
        (first_day + INTERVAL 3 MONTH)::DATE AS next_first_day
    FROM export_info
), quotas AS (
    SELECT *, annual_quota_usd / 4 * greatest(next_first_day - greatest(hire_date, first_day), 0)
        / (next_first_day - first_day) AS quota_usd
    FROM sales_reps, this_quarter WHERE is_active
)
SELECT rep_id, name, region, quota_usd, won.*, due.*, won_usd / nullif(quota_usd, 0) AS attainment,
    if(won_usd > quota_usd, 0, quota_usd - won_usd) AS gap_usd, due_usd / nullif(gap_usd, 0) AS coverage
FROM quotas,
LATERAL (
    SELECT count(*) AS won_deals, coalesce(sum(amount_usd), 0) AS won_usd FROM clean_deals
    WHERE owner_rep_id = rep_id AND is_won AND closed_date BETWEEN first_day AND today
) AS won,
LATERAL (
    SELECT count(*) AS due_deals, coalesce(sum(amount_usd), 0) AS due_usd FROM clean_deals
    WHERE owner_rep_id = rep_id AND NOT is_closed AND NOT is_won
        AND expected_close_date BETWEEN today AND next_first_day - 1
) AS due
