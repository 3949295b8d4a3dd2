-- uses: key_measure_values
SELECT measure, count(x) AS n_before, skewness(x) AS skew_before, count(y) AS n_after, skewness(y) AS skew_after
FROM (SELECT *, CASE WHEN x > -1 THEN ln(1 + x) END AS y FROM key_measure_values)
GROUP BY measure
