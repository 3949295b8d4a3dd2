-- uses: subscriber_static
SELECT segment, level, count(*) AS n_subscribers, count(*) FILTER (is_churn) AS n_churn,
    avg(is_churn::INT) AS churn_rate, count(*) < 100 AS is_small
FROM (
    SELECT *,
        CASE WHEN age < 18 THEN 'Under 18' WHEN age < 60 THEN '18-60' WHEN age >= 60 THEN 'Over 60' END AS age_bucket
    FROM subscriber_static
) UNPIVOT INCLUDE NULLS (level FOR segment IN (gender, marital_status, customer_language, contact_city, age_bucket))
GROUP BY ALL
