-- uses: subscriber_static, key_measure_values
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM (SELECT * FROM key_measure_values UNION ALL SELECT 'age', age FROM subscriber_static)
GROUP BY measure
