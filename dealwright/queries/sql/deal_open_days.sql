-- uses: stages
SELECT deal_id,
    created_at::DATE + unnest(range(coalesce(closed_at::DATE, data_through + 1) - created_at::DATE))::INTEGER
        AS snapshot_date,
    created_at::DATE AS created_date
FROM export_info, deals SEMI JOIN stages USING (stage)
