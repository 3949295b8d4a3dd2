-- uses: key_measure_values
WITH scaled AS (
    SELECT measure, if(measure = 'data_trafic_volume', x / 1e9, x) AS x FROM key_measure_values
), ranged AS (
    SELECT measure, 'raw' AS variant, x AS v, 0 AS lo, quantile_cont(x, 0.99) OVER (PARTITION BY measure) AS hi
    FROM scaled
    UNION ALL
    SELECT measure, 'log1p', ln(1 + x) AS v, min(v) OVER (PARTITION BY measure), max(v) OVER (PARTITION BY measure)
    FROM scaled WHERE x > -1
)
SELECT measure, variant, bin_no::INT AS bin_no, lo + (hi - lo) * bin_no / 35 AS lower_edge,
    lo + (hi - lo) * (bin_no + 1) / 35 AS upper_edge,
    count(*) FILTER (v BETWEEN lo AND hi AND least(floor(35 * (v - lo) / (hi - lo)), 34) = bin_no) AS n
FROM (SELECT *, unnest(range(35)) AS bin_no FROM ranged WHERE hi > lo)
GROUP BY ALL
