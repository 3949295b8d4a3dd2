SELECT churn, count(*) AS n_rows, coalesce(regexp_full_match(lower(churn), '[\s\pZ]*yes[\s\pZ]*'), false) AS is_churn
FROM churn_status
GROUP BY churn
