WITH keyed(source, subscriber_id, period, whole_row) AS (
    SELECT 'churn_status', subscriber_id, NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM churn_status
    UNION ALL SELECT 'sociodemo', subscriber_id, NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM sociodemo
    UNION ALL SELECT 'monthly_agg', subscriber_id, period_id, [unpack(COLUMNS(*)::VARCHAR)] FROM monthly_agg
    UNION ALL SELECT 'data_bundle', subscriber_id, periode, [unpack(COLUMNS(*)::VARCHAR)] FROM data_bundle
), counted AS (
    SELECT source, count(*) OVER same_key AS n_key, row_number() OVER same_key AS place, count(*) OVER (
        PARTITION BY source, [if(cell IN ('', 'nan', '-nan'), NULL, cell) FOR cell IN whole_row]
    ) AS n_same
    FROM keyed
    WINDOW same_key AS (PARTITION BY source, subscriber_id, nullif(period, ''))
)
SELECT source, count(*) AS n_rows, count(*) FILTER (place = 2) AS n_duplicate_keys,
    count(*) FILTER (n_key > 1) AS n_duplicate_rows, count(*) FILTER (place > 1) AS n_surplus_rows,
    n_duplicate_rows / n_rows AS duplicate_share, count(*) FILTER (n_same > 1) AS n_identical_rows
FROM counted
GROUP BY source
