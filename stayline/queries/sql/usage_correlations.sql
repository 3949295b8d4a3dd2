-- uses: monthly_usage
WITH cells AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS row_no, * EXCLUDE (subscriber_id, period_date) FROM monthly_usage)
    ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE x
)
SELECT a.feature AS feature_1, b.feature AS feature_2, count(*) AS n_rows,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation,
    CASE WHEN abs(correlation) >= 0.7
        THEN row_number() OVER (ORDER BY abs(correlation) DESC, feature_1, feature_2)::INT END AS strong_rank
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature < b.feature
GROUP BY a.feature, b.feature
