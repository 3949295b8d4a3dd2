-- uses: subscriber_static
SELECT *, sum(n_churners) OVER () / total_churners AS top_share
FROM (
    SELECT churn_date, row_number() OVER (ORDER BY churn_date IS NULL, count(*) DESC, churn_date)::INT AS rank,
        count(*) AS n_churners, sum(count(*)) OVER ()::BIGINT AS total_churners,
        count(churn_date) OVER () AS n_distinct_dates
    FROM subscriber_static
    WHERE is_churn
    GROUP BY churn_date
)
WHERE rank <= 15 AND churn_date IS NOT NULL
