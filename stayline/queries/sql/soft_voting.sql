-- uses: current_scores
SELECT subscriber_id, avg(p) AS p, (round(avg(p), 9) > 0.5)::INT AS predicted_class
FROM current_scores
WHERE model IN ('logistic', 'gbt_shallow', 'gbt_deep')
GROUP BY subscriber_id
HAVING count(*) = 3
