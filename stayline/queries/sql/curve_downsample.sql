-- uses: roc_curve, pr_curve
SELECT * EXCLUDE (n)
FROM (
    SELECT model, 'roc' AS curve, point_no, fpr AS x, tpr AS y, count(*) OVER (PARTITION BY model) AS n FROM roc_curve
    UNION ALL SELECT model, 'pr', point_no, recall, "precision", count(*) OVER (PARTITION BY model) FROM pr_curve
)
WHERE n <= 150 OR point_no IN [i * (n - 1) // 149 FOR i IN range(150)]
