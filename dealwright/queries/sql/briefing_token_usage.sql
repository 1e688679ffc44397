SELECT generated_on, model, count(*) AS briefings, count(DISTINCT deal_id) AS deals,
    count(*) FILTER (stale) AS stale_briefings,
    sum(coalesce(input_tokens, 0))::BIGINT AS input_tokens, sum(coalesce(output_tokens, 0))::BIGINT AS output_tokens
FROM stored_briefings
GROUP BY generated_on, model
