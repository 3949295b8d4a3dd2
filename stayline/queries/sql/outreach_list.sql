-- uses: current_scores, factor_descriptions
SELECT preset, subscriber_id, row_number() OVER (PARTITION BY preset ORDER BY p DESC, subscriber_id) AS rank, p,
    feature, clause, count(*) OVER (PARTITION BY preset) AS n_flagged
FROM current_scores
JOIN (VALUES ('aggressive', 0.10), ('balanced', 0.18), ('conservative', 0.50)) presets(preset, threshold)
    ON p >= threshold
LEFT JOIN (
    SELECT * FROM factor_descriptions
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, model ORDER BY direction <> 'increases_risk', rank) = 1
) USING (subscriber_id, model)
WHERE model = 'gbt_deep'
