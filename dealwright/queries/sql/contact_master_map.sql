SELECT contact_id,
    first(contact_id) OVER (
        PARTITION BY account_id,
            lower(regexp_replace(first_name, '^\p{Zs}+|\p{Zs}+$', '', 'g')),
            lower(regexp_replace(last_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
        ORDER BY created_at, contact_id
    ) AS master_contact_id
FROM contacts
