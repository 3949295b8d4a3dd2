-- uses: current_scores
WITH classes AS (
    SELECT model, label, count(*) AS m, sum(count(*)) OVER (PARTITION BY model) AS n, (3 * n + 9) // 10 AS t
    FROM current_scores WHERE label IN (0, 1) GROUP BY model, label
), quotas AS (
    SELECT model, label, t * m // n + (
        row_number() OVER (PARTITION BY model ORDER BY t * m % n DESC, label)
        <= t - sum(t * m // n) OVER (PARTITION BY model)
    )::INT AS quota
    FROM classes
)
SELECT subscriber_id, model, label, p,
    CASE row_number() OVER (PARTITION BY model, label ORDER BY md5('42:' || subscriber_id), subscriber_id) <= quota
        WHEN true THEN 'test' WHEN false THEN 'train'
    END AS split
FROM current_scores LEFT JOIN quotas USING (model, label)
