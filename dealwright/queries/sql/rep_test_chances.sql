-- uses: deal_backtest_split
SELECT deal_id, label, weight, least(greatest(probability_pct, 1), 99) / 100 AS chance
FROM deal_backtest_split JOIN deal_daily_snapshots USING (deal_id, snapshot_date)
WHERE split = 'test'
