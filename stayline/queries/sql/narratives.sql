-- uses: current_scores, factor_descriptions, retention_action
WITH facts AS (
    SELECT subscriber_id, p, action_text, abs(subscriber_id % 2) AS v,
        (list(clause ORDER BY rank) FILTER (direction = 'increases_risk'))[1:3] AS up,
        arg_min(clause, rank) FILTER (direction = 'decreases_risk') AS down
    FROM current_scores JOIN factor_descriptions USING (subscriber_id, model)
    JOIN retention_action USING (subscriber_id)
    WHERE model = 'gbt_deep' AND rank <= 4
    GROUP BY ALL
)
SELECT subscriber_id, CASE WHEN p >= 0.7 THEN 'very high' WHEN p >= 0.5 THEN 'high' WHEN p >= 0.18 THEN 'elevated'
        WHEN p >= 0.15 THEN 'moderate' ELSE 'low' END AS risk_word,
    concat_ws(' ', book['intro_' || v], risk_word || '.', if(up IS NULL, NULL, book['raising_' || v]),
        [up[1], up[1] || ' and ' || up[2], up[1] || ', ' || up[2] || ', and ' || up[3]][len(up)] || '.',
        if(down IS NULL, NULL, book[if(up IS NULL, 'calm_', 'offset_') || v]), down || '.',
        action_text, book['caveat_' || v]) AS explanation
FROM (SELECT *, (SELECT map(list(phrase_key), list(phrase)) FROM phrase_book) AS book FROM facts)
