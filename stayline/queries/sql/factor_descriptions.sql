-- uses: top_factors
SELECT subscriber_id, model, rank, feature, if(shap_value > 0, 'increases_risk', 'decreases_risk') AS direction,
    label AS short_label, category,
    coalesce([c.clause FOR c IN clauses IF c.match_value = wanted AND c.clause IS NOT NULL][1], label) AS clause
FROM (
    SELECT *, coalesce(short_label, feature) AS label, CASE kind
        WHEN 'numeric' THEN ['low', 'high'][1 + (value_num >= middle)::INT]
        WHEN 'flag' THEN ['absent', 'present'][1 + (value_num >= 0.5)::INT]
        WHEN 'categorical' THEN value_str END AS wanted
    FROM top_factors LEFT JOIN feature_catalogue USING (feature)
    JOIN (SELECT model, feature, median(value_num) AS middle FROM grouped_attributions GROUP BY ALL)
        USING (model, feature)
)
