-- Every key of the four cleaned sources, with its numbers of rows and of distinct rows.
-- uses: clean_lifecycle, clean_demographics, clean_usage, clean_bundles
SELECT 'churn_status' AS source, subscriber_id, NULL::DATE AS period_date, count(*) AS n_rows,
    count(DISTINCT t) AS n_versions
FROM clean_lifecycle t GROUP BY ALL
UNION ALL SELECT 'sociodemo', subscriber_id, NULL, count(*), count(DISTINCT t)
FROM (SELECT * EXCLUDE (msisdn) FROM clean_demographics) t GROUP BY ALL
UNION ALL SELECT 'monthly_agg', subscriber_id, period_date, count(*), count(DISTINCT t)
FROM (SELECT * EXCLUDE (period_id) FROM clean_usage) t GROUP BY ALL
UNION ALL SELECT 'data_bundle', subscriber_id, period_date, count(*), count(DISTINCT t)
FROM clean_bundles t GROUP BY ALL
