-- uses: current_scores
SELECT subscriber_id, model, p, CASE WHEN p < 0.2 THEN 'low' WHEN p < 0.5 THEN 'medium' ELSE 'high' END AS risk_tier,
    p >= 0.18 AS is_flagged
FROM current_scores
