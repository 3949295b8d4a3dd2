-- uses: top_factors
WITH strongest AS (
    SELECT subscriber_id, if(shap_value > 0 AND rank <= 4, feature, NULL) AS driver,
        if(category = 'tenure', if(value_num >= 1095, 'tenure_long', 'tenure_short'), category) AS topic
    FROM top_factors LEFT JOIN feature_catalogue USING (feature)
    WHERE model = 'gbt_deep'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY driver IS NULL, rank) = 1
), chosen AS (
    SELECT subscriber_id, driver, CASE WHEN driver IS NULL THEN 'none'
        WHEN 'action_' || topic IN (SELECT phrase_key FROM phrase_book) THEN topic ELSE 'demographic' END AS action_key
    FROM strongest
)
SELECT chosen.*, phrase AS action_text FROM chosen LEFT JOIN phrase_book ON phrase_key = 'action_' || action_key
