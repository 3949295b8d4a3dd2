-- uses: snapshot_backfill
WITH cells AS (
    SELECT snapshot_date = DATE '2024-12-01' AS is_current, feature,
        if(feature IN ('gender', 'marital_status', 'customer_language'), text, NULL) AS level,
        if(level IS NULL, round_even(try_cast(text AS DOUBLE) * 1e6, 0) / 1e6, NULL) AS number,
        if(isfinite(number), number, NULL) AS value
    FROM (SELECT snapshot_date, COLUMNS(* EXCLUDE (subscriber_id, label, snapshot_date))::VARCHAR FROM snapshot_backfill)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
    WHERE snapshot_date IN (DATE '2024-10-01', DATE '2024-12-01')
), numbered AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
        count(*) OVER (PARTITION BY feature) AS n
    FROM cells
    WHERE NOT is_current AND value IS NOT NULL
), deciles AS (
    SELECT feature, value AS decile FROM numbered, range(1, 11) AS tenths(k) WHERE place = (k * n + 9) // 10
    UNION SELECT feature, 'infinity'::DOUBLE FROM cells
), bands AS (
    SELECT feature, level, up_to, count(*) FILTER (NOT is_current) AS n_baseline, count(*) FILTER (is_current) AS n_current
    FROM (SELECT *, (SELECT min(decile) FROM deciles d WHERE d.feature = c.feature AND decile >= value) AS up_to FROM cells c)
    GROUP BY ALL
), shares AS (
    SELECT *, level IS NULL AND up_to IS NULL AS is_missing,
        (n_baseline + 0.5) / sum(n_baseline + 0.5) OVER (PARTITION BY feature) AS p,
        (n_current + 0.5) / sum(n_current + 0.5) OVER (PARTITION BY feature) AS q
    FROM bands
)
SELECT feature, count(*) AS n_bands,
    sum(if(is_missing, n_baseline, 0)) / sum(n_baseline) AS missing_baseline,
    sum(if(is_missing, n_current, 0)) / sum(n_current) AS missing_current,
    sum(if(n_baseline = 0, n_current, 0)) / sum(n_current) AS unseen_current,
    sum((q - p) * ln(q / p)) AS psi,
    CASE WHEN psi >= 0.25 THEN 'major' WHEN psi >= 0.1 THEN 'moderate' ELSE 'stable' END AS shift
FROM shares
GROUP BY feature
