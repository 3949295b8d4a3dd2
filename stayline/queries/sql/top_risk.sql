-- uses: current_scores
SELECT model, row_number() OVER (PARTITION BY model ORDER BY p DESC, subscriber_id)::INT AS rank, subscriber_id, p
FROM current_scores
WHERE p >= 0.18
QUALIFY rank <= 3
