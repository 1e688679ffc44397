-- uses: contact_master_map
WITH people AS (
    SELECT master_contact_id AS contact_id, max(phone) AS phone, max(job_title) AS job_title,
        max(seniority) AS seniority, count(*) AS records
    FROM contacts JOIN contact_master_map USING (contact_id)
    GROUP BY master_contact_id
)
SELECT contact_id, account_id,
    regexp_replace(first_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS first_name,
    regexp_replace(last_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS last_name,
    lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS email,
    coalesce(contacts.phone, people.phone) AS phone,
    coalesce(contacts.job_title, people.job_title) AS job_title,
    coalesce(contacts.seniority, people.seniority, 'Unknown') AS seniority,
    created_at, records - 1 AS duplicates_merged
FROM contacts JOIN people USING (contact_id)
