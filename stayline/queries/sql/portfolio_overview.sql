-- uses: tiered_scores
SELECT model, tier AS risk_tier, count(*) FILTER (s.risk_tier = tier) AS n_subscribers,
    100 * n_subscribers / count(*) AS pct, count(*) AS total_customers, avg(p) AS avg_probability
FROM (SELECT *, unnest(['low', 'medium', 'high']) AS tier FROM tiered_scores) s
GROUP BY model, tier
