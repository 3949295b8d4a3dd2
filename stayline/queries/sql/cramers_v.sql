-- uses: subscriber_static
WITH levels AS (
    SELECT feature, coalesce(level, 'Missing') AS level, count(*) AS n, count(*) FILTER (is_churn) AS n_churn
    FROM subscriber_static
    UNPIVOT INCLUDE NULLS (level FOR feature IN (gender, marital_status, customer_language, classe_anciennete))
    GROUP BY ALL
), cells AS (
    SELECT feature, observed, count(*) OVER (PARTITION BY feature) // 2 AS n_levels,
        n * sum(observed) OVER (PARTITION BY feature, outcome) / sum(observed) OVER (PARTITION BY feature) AS expected
    FROM (SELECT *, unnest([true, false]) AS outcome, unnest([n_churn, n - n_churn]) AS observed FROM levels)
)
SELECT feature, n_levels, CASE WHEN n_levels > 1 AND min(expected) > 0
        THEN sum(greatest(abs(observed - expected) - if(n_levels = 2, 0.5, 0), 0) ** 2 / expected) END AS chi2,
    sqrt(chi2 / sum(observed)) AS cramers_v, row_number() OVER (ORDER BY chi2 DESC NULLS LAST, feature)::INT AS rank
FROM cells
GROUP BY feature, n_levels
