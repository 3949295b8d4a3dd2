-- uses: table_profile, date_column_profile, label_date_audit, chronology_violations, lifecycle_gaps
-- uses: key_overlap, duplicate_keys
WITH figures(check_name, source, subject, metrics, numbers) AS (
    SELECT 'table_profile', source, column_name, ['n_rows', 'n_null'], [n_rows, n_null] FROM table_profile
    UNION ALL SELECT 'date_column_profile', source, column_name, ['n_parsed', 'share_parsed'],
        [n_parsed, share_parsed] FROM date_column_profile
    UNION ALL SELECT 'label_date_audit', 'churn_status', column_name, ['share_churn', 'share_no_churn'],
        [share_churn, share_no_churn] FROM label_date_audit
    UNION ALL SELECT 'chronology_violations', 'churn_status', earlier_column || '<=' || later_column,
        ['n_both', 'n_violations'], [n_both, n_violations] FROM chronology_violations
    UNION ALL SELECT 'lifecycle_gaps', 'churn_status', gap || ':' || is_churn, ['n', 'p50'], [n, p50]
        FROM lifecycle_gaps
    UNION ALL SELECT 'key_overlap', source, 'subscriber_id', ['n_ids', 'n_null_ids', 'overlap_share'],
        [n_ids, n_null_ids, overlap_share] FROM key_overlap
    UNION ALL SELECT 'duplicate_keys', source, 'key', ['n_duplicate_rows', 'n_duplicate_keys', 'n_identical_rows'],
        [n_duplicate_rows, n_duplicate_keys, n_identical_rows] FROM duplicate_keys
)
SELECT check_name, source, subject, unnest(metrics) AS metric, unnest(numbers) AS value FROM figures
