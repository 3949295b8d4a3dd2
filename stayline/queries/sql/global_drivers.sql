-- uses: grouped_attributions
SELECT model, feature, row_number() OVER (PARTITION BY model ORDER BY mean_abs_shap DESC, feature)::INT AS rank,
    mean_abs_shap, is_categorical_group, coalesce(short_label, feature) AS short_label, note
FROM (
    SELECT model, feature, sum(abs(shap_value)) / max(n) AS mean_abs_shap, max(n_columns) > 1 AS is_categorical_group
    FROM (SELECT *, count(DISTINCT subscriber_id) OVER (PARTITION BY model) AS n FROM grouped_attributions)
    GROUP BY ALL
) LEFT JOIN feature_catalogue USING (feature)
QUALIFY rank <= 10
