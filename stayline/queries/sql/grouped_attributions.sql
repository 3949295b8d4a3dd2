SELECT subscriber_id, model, coalesce(parent, input) AS feature, round(sum(shap_value), 9) AS shap_value,
    count(DISTINCT input)::INT AS n_columns, max(value_num) FILTER (parent IS NULL) AS value_num,
    max(value_str) AS value_str
FROM (
    SELECT DISTINCT subscriber_id, model, feature AS input, if(isfinite(value_num), value_num, NULL) AS value_num,
        value_str, shap_value,
        nullif(regexp_extract(feature, '^(gender|marital_status|customer_language)(_|$)', 1), '') AS parent
    FROM backtest_attributions
    WHERE subscriber_id IS NOT NULL AND model IS NOT NULL AND feature IS NOT NULL AND isfinite(shap_value)
)
GROUP BY ALL
