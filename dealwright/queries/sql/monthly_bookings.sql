-- uses: stages
SELECT strftime(closed_at, '%Y-%m') AS month, count(*) AS won_deals, sum(amount_usd) AS won_usd
FROM deals SEMI JOIN stages USING (stage)
WHERE is_won
GROUP BY month
