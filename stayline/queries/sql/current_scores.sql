SELECT subscriber_id, model, label, p, scored_at
FROM backtest_scores
WHERE subscriber_id IS NOT NULL AND model IS NOT NULL AND NOT isnan(p) AND p BETWEEN 0 AND 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY subscriber_id, model ORDER BY scored_at DESC NULLS LAST, p DESC, label DESC NULLS LAST
)
