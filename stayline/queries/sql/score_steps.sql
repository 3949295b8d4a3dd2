-- Each model's distinct labelled scores, with the counts at and above each.
-- uses: current_scores
SELECT model, p, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg,
    row_number() OVER downwards AS step_no,
    sum(pos) OVER downwards::BIGINT AS tp, sum(neg) OVER downwards::BIGINT AS fp,
    nullif(sum(pos) OVER (PARTITION BY model), 0) AS positives,
    nullif(sum(neg) OVER (PARTITION BY model), 0) AS negatives
FROM current_scores
WHERE label IN (0, 1)
GROUP BY model, p
WINDOW downwards AS (PARTITION BY model ORDER BY p DESC)
