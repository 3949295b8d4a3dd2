-- uses: survival_curves
SELECT level AS age_band, max(n_at_risk) AS n_subscribers, sum(n_events)::BIGINT AS n_events,
    min(duration) FILTER (survival <= 0.5 + 1e-9) AS median_days, arg_max(survival, duration) AS final_survival
FROM survival_curves
WHERE segment IN ('everyone', 'age_band')
GROUP BY level
