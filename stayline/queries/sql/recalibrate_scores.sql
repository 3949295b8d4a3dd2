-- uses: split_scores, isotonic_values
WITH corrected AS (
    SELECT scores.*, coalesce(
        below.calibrated_p
            + (above.calibrated_p - below.calibrated_p) * ((scores.p - below.p) / nullif(above.p - below.p, 0)),
        below.calibrated_p,
        above.calibrated_p
    ) AS calibrated_p
    FROM split_scores AS scores
    ASOF LEFT JOIN isotonic_values AS below ON scores.model = below.model AND scores.p >= below.p
    ASOF LEFT JOIN isotonic_values AS above ON scores.model = above.model AND scores.p <= above.p
)
SELECT subscriber_id, model, split, p, calibrated_p,
    avg((p - label) ** 2) FILTER (split = 'test') OVER (PARTITION BY model) AS brier_before,
    avg((calibrated_p - label) ** 2) FILTER (split = 'test') OVER (PARTITION BY model) AS brier_after
FROM corrected
