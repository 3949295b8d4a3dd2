-- uses: score_steps
SELECT model, row_number() OVER (PARTITION BY model ORDER BY step_no) - 1 AS point_no, p AS threshold, fp, tp,
    fp / negatives AS fpr, tp / positives AS tpr
FROM (
    SELECT model, step_no, p, fp, tp, negatives, positives FROM score_steps
    QUALIFY step_no = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER (PARTITION BY model ORDER BY step_no)
    UNION ALL SELECT model, 0, NULL, 0, 0, negatives, positives FROM score_steps WHERE step_no = 1
)
