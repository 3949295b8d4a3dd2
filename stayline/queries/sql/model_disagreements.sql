-- uses: model_classes
SELECT subscriber_id, a.p AS shallow_p, a.class AS shallow_class, b.p AS deep_p, b.class AS deep_class,
    round(abs(a.p - b.p), 9) AS gap, row_number() OVER (ORDER BY gap DESC, subscriber_id) AS rank
FROM model_classes a JOIN model_classes b USING (subscriber_id)
WHERE a.model = 'gbt_shallow' AND b.model = 'gbt_deep' AND a.class <> b.class
