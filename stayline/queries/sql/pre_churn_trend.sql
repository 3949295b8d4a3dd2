-- uses: event_aligned_usage
SELECT (days_before_churn // 15 * 15)::INT AS bucket, count(*) AS n_observations,
    avg(COLUMNS('^(recharge_amount|number_of_recharges|mou_onnet|data_trafic_volume)$')) AS '\1_mean',
    avg(if(number_of_recharges > 0 OR mou_onnet > 0, 1, 0)) AS active_share
FROM event_aligned_usage
WHERE days_before_churn BETWEEN 0 AND 210
GROUP BY bucket
