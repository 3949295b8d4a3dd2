-- uses: subscriber_static, tenure_classes
SELECT classe_anciennete, class_order, nullif(count(subscriber_id), 0) AS n_subscribers,
    round_even(10000 * n_subscribers / sum(n_subscribers) OVER (), 0) / 100 AS pct, avg(is_churn::INT) AS churn_rate
FROM tenure_classes LEFT JOIN subscriber_static USING (classe_anciennete)
GROUP BY classe_anciennete, class_order
