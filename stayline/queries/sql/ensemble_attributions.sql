-- uses: grouped_attributions
SELECT subscriber_id, feature, round(sum(shap_value) / 3, 9) AS shap_value, count(*)::INT AS n_members
FROM (
    SELECT * FROM grouped_attributions
    WHERE model IN ('logistic', 'gbt_shallow', 'gbt_deep')
    QUALIFY count(DISTINCT model) OVER (PARTITION BY subscriber_id) = 3
)
GROUP BY ALL
