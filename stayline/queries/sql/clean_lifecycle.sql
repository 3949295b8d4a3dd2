-- uses: parsed_lifecycle
SELECT * REPLACE (CASE WHEN is_churn THEN churn_date END AS churn_date)
FROM parsed_lifecycle
WHERE subscriber_id IS NOT NULL
