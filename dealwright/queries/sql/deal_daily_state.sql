-- uses: stages, deal_open_days, deal_end_of_day_state
WITH in_force AS (
    SELECT deal_id, snapshot_date, max(change_date) AS change_date
    FROM deal_open_days JOIN deal_end_of_day_state USING (deal_id)
    WHERE change_date <= snapshot_date
    GROUP BY deal_id, snapshot_date
)
SELECT snapshot_date, deal_id, owner_rep_id, stage, stage_order, amount_usd, probability_pct, expected_close_date,
    close_date_pushes, snapshot_date - stage_entered_date AS days_in_stage,
    expected_close_date - snapshot_date AS days_to_expected_close, days_to_expected_close < 0 AS is_close_date_past
FROM in_force JOIN deal_end_of_day_state USING (deal_id, change_date) JOIN stages USING (stage)
