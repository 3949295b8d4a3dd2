-- uses: horizon_label
WITH classes AS (
    SELECT label, count(*) AS m, sum(count(*)) OVER () AS n, (3 * n + 9) // 10 AS t FROM horizon_label GROUP BY label
), quotas AS (
    SELECT label,
        t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, label) <= t - sum(t * m // n) OVER ())::INT AS quota
    FROM classes
)
SELECT subscriber_id, label, if(
    row_number() OVER (PARTITION BY label ORDER BY md5('42:' || subscriber_id), subscriber_id) <= quota, 'test', 'train'
) AS split
FROM horizon_label JOIN quotas USING (label)
