-- uses: clean_deals, deal_daily_snapshots
SELECT snapshot_date, days.deal_id, days.owner_rep_id,
    count(closed.deal_id) AS rep_closed_deals, count(*) FILTER (closed.is_won) AS rep_won_deals,
    (rep_won_deals + 3) / (rep_closed_deals + 10) AS rep_win_rate
FROM deal_daily_snapshots AS days
LEFT JOIN (FROM clean_deals WHERE is_closed) AS closed
    ON closed.owner_rep_id = days.owner_rep_id AND closed.closed_date <= snapshot_date
GROUP BY snapshot_date, days.deal_id, days.owner_rep_id
