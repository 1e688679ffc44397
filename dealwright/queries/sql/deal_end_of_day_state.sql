-- uses: clean_deal_history
SELECT closing.deal_id, closing.change_date, closing.history_id, closing.to_stage AS stage, closing.amount_usd,
    closing.probability_pct, closing.expected_close_date, closing.owner_rep_id,
    count(*) FILTER (so_far.change_type = 'close_date_change') AS close_date_pushes,
    arg_max(so_far.change_date, so_far.history_id)
        FILTER (so_far.change_type IN ('created', 'stage_change')) AS stage_entered_date
FROM clean_deal_history AS closing
JOIN clean_deal_history AS so_far ON so_far.deal_id = closing.deal_id AND so_far.history_id <= closing.history_id
WHERE closing.history_id IN (SELECT max(history_id) FROM clean_deal_history GROUP BY deal_id, change_date)
GROUP BY ALL
