-- uses: stages
WITH logged AS (SELECT DISTINCT ON (deal_id) * FROM deal_stage_history ORDER BY history_id DESC)
SELECT deal_id, 'no_log' AS problem, NULL::BIGINT AS last_history_id, []::VARCHAR[] AS differing_columns
FROM deals SEMI JOIN stages USING (stage) ANTI JOIN logged USING (deal_id)
UNION ALL
SELECT deal_id, 'differs', history_id,
    list_where(
        ['stage', 'amount_usd', 'probability_pct', 'expected_close_date', 'owner_rep_id'],
        [
            deals.stage <> logged.to_stage,
            deals.amount_usd IS DISTINCT FROM logged.amount_usd,
            deals.probability_pct <> logged.probability_pct,
            deals.expected_close_date <> logged.expected_close_date,
            deals.owner_rep_id <> logged.owner_rep_id
        ]
    ) AS differing
FROM deals SEMI JOIN stages USING (stage) JOIN logged USING (deal_id)
WHERE len(differing) > 0
