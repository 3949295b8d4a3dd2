-- uses: cleaned_keys
SELECT source, subscriber_id, period_date, n_rows, n_versions > 1 AS is_conflict FROM cleaned_keys WHERE n_rows > 1
