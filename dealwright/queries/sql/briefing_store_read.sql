WITH readable AS (
    SELECT DISTINCT ON (deal_id) *, try_cast(body AS JSON) AS doc FROM stored_briefings
    WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
    ORDER BY entry_id DESC
)
SELECT deal_id, entry_id, deal_name, generated_on, model, material_key,
    if(json_type(doc, 'situation') = 'VARCHAR', doc ->> 'situation', NULL) AS situation,
    if(json_type(doc, 'why') = 'VARCHAR', doc ->> 'why', NULL) AS why,
    if(json_type(doc, 'action') = 'VARCHAR', doc ->> 'action', NULL) AS action,
    if(json_type(doc, 'headline') = 'VARCHAR', doc ->> 'headline', NULL) AS headline,
    CASE WHEN json_type(doc, 'risks') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.risks[*]'))
        THEN doc ->> '$.risks[*]' END AS risks,
    CASE WHEN json_type(doc, 'next_steps') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.next_steps[*]'))
        THEN doc ->> '$.next_steps[*]' END AS next_steps,
    stale IS TRUE AS stale, stale_reason
FROM readable
