-- uses: subscriber_static
SELECT date_trunc('month', churn_date)::DATE AS churn_month, count(*) AS n_churners
FROM subscriber_static
WHERE churn_date IS NOT NULL
GROUP BY ALL
