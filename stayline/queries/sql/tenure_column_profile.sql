-- uses: parsed_lifecycle
SELECT 'churn_status' AS source, 'classe_anciennete' AS column_name, classe_anciennete AS level, count(*) AS n_rows,
    avg(is_churn::INT) FILTER (classe_anciennete IS NOT NULL) AS share_churn, 1 - share_churn AS share_no_churn
FROM parsed_lifecycle
GROUP BY classe_anciennete
