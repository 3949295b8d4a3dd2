-- uses: grouped_attributions
SELECT subscriber_id, model, row_number() OVER (
        PARTITION BY subscriber_id, model ORDER BY abs(shap_value) DESC, feature_order NULLS LAST, feature
    )::INT AS rank, feature, value_num, value_str, shap_value
FROM grouped_attributions LEFT JOIN feature_catalogue USING (feature)
QUALIFY rank <= 6
