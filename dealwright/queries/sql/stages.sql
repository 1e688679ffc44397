SELECT stage, least(place, 6)::INTEGER AS stage_order, place >= 6 AS is_closed
FROM unnest(['Prospecting', 'Qualified', 'Demo', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost'])
    WITH ORDINALITY AS listed(stage, place)
