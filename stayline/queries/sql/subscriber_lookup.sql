-- uses: current_scores
SELECT subscriber_id, model, p, subscriber_id = 77 AS is_exact
FROM current_scores
WHERE subscriber_id::VARCHAR LIKE '%77%'
