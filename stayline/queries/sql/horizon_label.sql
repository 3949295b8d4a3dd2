-- uses: subscriber_static
SELECT subscriber_id, if(churn_date <= TIMESTAMP '2025-03-01', 1, 0) AS label
FROM subscriber_static
WHERE date_activation <= TIMESTAMP '2024-12-01' AND (churn_date IS NULL OR churn_date > TIMESTAMP '2024-12-01')
