-- uses: subscriber_static, monthly_usage
WITH cells(source, column_name, is_missing) AS (
    SELECT 'subscriber_static', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL AS '\0' FROM subscriber_static) ON COLUMNS(*))
    UNION ALL
    SELECT 'monthly_usage', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL AS '\0' FROM monthly_usage) ON COLUMNS(*))
)
SELECT source, column_name, count(*) FILTER (is_missing) AS n_missing,
    round_even(10000 * n_missing / count(*), 0) / 100 AS pct_missing,
    row_number() OVER (PARTITION BY source ORDER BY n_missing DESC, column_name)::INT AS rank
FROM cells
GROUP BY source, column_name
HAVING n_missing > 0
