SELECT *, count(*) OVER () AS n_null_ids FROM churn_status WHERE subscriber_id IS NULL ORDER BY ALL NULLS FIRST LIMIT 5
