-- uses: isotonic_values
SELECT model, min(p) AS low, max(p) AS high, sum(n_rows)::BIGINT AS n_rows, sum(n_positive)::BIGINT AS n_positive,
    calibrated_p
FROM isotonic_values
GROUP BY ALL
