-- uses: score_steps
SELECT model, step_no AS point_no, p AS threshold, tp / positives AS recall, tp / (tp + fp) AS "precision"
FROM score_steps
UNION ALL SELECT model, 0, NULL, 0, 1 FROM score_steps WHERE step_no = 1
