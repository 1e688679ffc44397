-- uses: clean_deal_history
SELECT deal_id, history_id AS last_history_id, changed_at, to_stage AS stage, amount_usd, probability_pct,
    expected_close_date, owner_rep_id, count(*) OVER log AS changes,
    count(*) FILTER (change_type = 'close_date_change') OVER log AS close_date_pushes,
    arg_max(change_date, history_id) FILTER (change_type IN ('created', 'stage_change')) OVER log AS stage_entered_date
FROM clean_deal_history
WINDOW log AS (PARTITION BY deal_id)
QUALIFY history_id = max(history_id) OVER log
