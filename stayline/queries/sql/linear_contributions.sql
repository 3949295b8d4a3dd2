-- What every term of the stored linear model adds to every subscriber's log-odds.
-- uses: snapshot_values
SELECT subscriber_id, term, kind, feature, weight * coalesce((CASE kind
    WHEN 'intercept' THEN 1 WHEN 'numeric' THEN text::DOUBLE ELSE if(text = level_name, 1, 0)
END - center) / nullif(spread, 0), 0) AS contribution
FROM (SELECT *, if(kind = 'intercept', 'label', feature) AS input FROM linear_terms)
JOIN (SELECT * RENAME (feature AS input) FROM snapshot_values) USING (input)
