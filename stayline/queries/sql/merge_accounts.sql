-- uses: raw_ids, cleaned_keys, subscriber_static, monthly_usage
WITH pairs(source, partner, output_table) AS (
    VALUES ('churn_status', 'sociodemo', 'subscriber_static'), ('sociodemo', 'churn_status', 'subscriber_static'),
        ('monthly_agg', 'data_bundle', 'monthly_usage'), ('data_bundle', 'monthly_agg', 'monthly_usage')
), outputs(output_table, n_output_rows, n_output_subscribers) AS (
    SELECT 'subscriber_static', count(*), count(DISTINCT subscriber_id) FROM subscriber_static
    UNION ALL SELECT 'monthly_usage', count(*), count(DISTINCT subscriber_id) FROM monthly_usage
), accounts AS (
    SELECT k.source, output_table, sum(k.n_rows)::BIGINT AS n_cleaned, sum(k.n_rows - k.n_versions)::BIGINT AS n_copies,
        sum(if(k.n_versions > 1, k.n_versions, 0))::BIGINT AS n_conflicting,
        count(*) FILTER (k.n_versions = 1) AS n_kept,
        count(*) FILTER (k.n_versions = 1 AND other.n_versions IS DISTINCT FROM 1) AS n_unmatched
    FROM cleaned_keys k JOIN pairs USING (source) LEFT JOIN cleaned_keys other
        ON other.source = partner AND other.subscriber_id IS NOT DISTINCT FROM k.subscriber_id
        AND other.period_date IS NOT DISTINCT FROM k.period_date
    GROUP BY ALL
)
SELECT source, n_read, n_read - n_cleaned AS n_no_id, n_copies, n_conflicting, n_kept, n_unmatched, outputs.*
FROM accounts JOIN outputs USING (output_table)
JOIN (SELECT source, count(*) AS n_read FROM raw_ids GROUP BY ALL) USING (source)
