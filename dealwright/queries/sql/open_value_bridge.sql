-- uses: deal_daily_snapshots
WITH known AS (FROM deal_daily_snapshots WHERE snapshot_date <= (FROM export_info)),
periods AS (
    SELECT strftime(first_day, '%Y-%m') AS month, first_day::DATE - 1 AS period_start,
        least(last_day(first_day), data_through) AS period_end
    FROM (
        SELECT data_through, unnest(generate_series(
            date_trunc('month', (SELECT min(snapshot_date) FROM known)), data_through, INTERVAL 1 MONTH
        )) AS first_day
        FROM export_info
    )
),
moves AS (
    SELECT month, bool_or(snapshot_date = period_start) AS is_opening,
        arg_min(coalesce(amount_usd, 0), snapshot_date) AS first_usd,
        arg_max(coalesce(amount_usd, 0), snapshot_date) AS last_usd,
        CASE WHEN bool_or(snapshot_date = period_end) THEN 'closing'
            WHEN bool_or(outcome_closed_date BETWEEN period_start AND period_end)
                THEN if(bool_or(outcome_is_won), 'won', 'lost')
            ELSE 'other' END AS fate
    FROM periods JOIN known ON snapshot_date BETWEEN period_start AND period_end
    GROUP BY month, deal_id
)
SELECT month,
    count(*) FILTER (is_opening) AS opening_deals, sum(if(is_opening, first_usd, 0)) AS opening_usd,
    count(*) FILTER (NOT is_opening) AS added_deals, sum(if(NOT is_opening, first_usd, 0)) AS added_usd,
    sum(greatest(last_usd - first_usd, 0)) AS raised_usd, sum(greatest(first_usd - last_usd, 0)) AS lowered_usd,
    count(*) FILTER (fate = 'won') AS won_deals, sum(if(fate = 'won', last_usd, 0)) AS won_usd,
    count(*) FILTER (fate = 'lost') AS lost_deals, sum(if(fate = 'lost', last_usd, 0)) AS lost_usd,
    count(*) FILTER (fate = 'other') AS other_deals, sum(if(fate = 'other', last_usd, 0)) AS other_usd,
    count(*) FILTER (fate = 'closing') AS closing_deals, sum(if(fate = 'closing', last_usd, 0)) AS closing_usd
FROM periods LEFT JOIN moves USING (month)
GROUP BY month
