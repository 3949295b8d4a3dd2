-- uses: threshold_sweep
SELECT model, threshold_pct / 100 AS threshold, tn, fp, fn, tp, cost_5 AS total_cost
FROM threshold_sweep
WHERE threshold_pct = 18
