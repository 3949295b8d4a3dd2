-- uses: threshold_sweep, calibration
SELECT model, fn_cost, threshold_pct / 100 AS threshold, tn, fp, fn, tp, fn_cost * fn + fp AS total_cost, brier
FROM (SELECT *, unnest([2, 5, 10]) AS fn_cost FROM threshold_sweep)
JOIN (SELECT model, max(brier) AS brier FROM calibration GROUP BY model) USING (model)
QUALIFY row_number() OVER (PARTITION BY model, fn_cost ORDER BY total_cost, threshold_pct) = 1
