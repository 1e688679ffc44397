WITH starts AS (
    SELECT deal_id, history_id, to_stage AS stage, changed_at::DATE AS start_date
    FROM (SELECT DISTINCT * FROM deal_stage_history WHERE changed_at::DATE <= (FROM export_info))
    QUALIFY to_stage IS DISTINCT FROM lag(to_stage) OVER (PARTITION BY deal_id ORDER BY history_id)
),
stays AS (
    SELECT deal_id, stage, coalesce(lead(stage) OVER log, stage) AS next_stage,
        greatest(coalesce(lead(start_date) OVER log, (FROM export_info)) - start_date, 0) AS days,
        deal_id IN (SELECT deal_id FROM deals WHERE is_won) AS is_won
    FROM starts
    WINDOW log AS (PARTITION BY deal_id ORDER BY history_id)
)
SELECT stage, next_stage, count(*) AS stays, count(DISTINCT deal_id) AS deals,
    count(DISTINCT deal_id) FILTER (is_won) AS won_deals,
    count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share, median(days) AS median_days
FROM stays
GROUP BY stage, next_stage
