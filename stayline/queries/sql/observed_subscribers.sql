-- The active subscribers of each snapshot date and window length, with their features before logarithms.
-- uses: subscriber_static, monthly_usage
WITH snapshots(snapshot_date, window_days) AS (
    VALUES (DATE '2024-12-01', 90), (DATE '2024-10-01', 180), (DATE '2024-11-01', 180), (DATE '2024-12-01', 180)
), observed AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY snapshot_date, window_days ORDER BY period_date DESC NULLS LAST) AS recency,
        if(count(DISTINCT period_date) OVER (PARTITION BY snapshot_date, window_days) < 2, 0,
            CASE recency WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END) AS sign
    FROM subscriber_static
    JOIN snapshots ON date_activation <= snapshot_date AND (churn_date IS NULL OR churn_date > snapshot_date)
    LEFT JOIN (SELECT * RENAME (subscriber_id AS user_id) FROM monthly_usage)
        ON user_id = subscriber_id AND period_date >= snapshot_date - window_days AND period_date < snapshot_date
)
SELECT subscriber_id,
    coalesce(avg(recharge_amount), 0) AS recharge_amount_mean,
    coalesce(sum(recharge_amount), 0) AS recharge_amount_sum,
    coalesce(avg(number_of_recharges), 0) AS number_of_recharges_mean,
    coalesce(avg(mou_onnet), 0) AS mou_onnet_mean,
    coalesce(avg(data_trafic_volume), 0) AS data_trafic_volume_mean,
    coalesce(avg(total_data_revenu_amount), 0) AS total_data_revenu_amount_mean,
    coalesce(avg(total_voice_revenu_amount), 0) AS total_voice_revenu_amount_mean,
    coalesce(avg(revenu_furfait_data_dinar), 0) AS revenu_furfait_data_dinar_mean,
    count(DISTINCT period_date) AS n_periods_observed,
    least(window_days + 1, CASE WHEN last_call_date < snapshot_date
        THEN (epoch_us(snapshot_date::TIMESTAMP) - epoch_us(last_call_date)) // 86400000000 END
    ) AS days_since_last_call,
    (epoch_us(snapshot_date::TIMESTAMP) - epoch_us(date_activation)) // 86400000000 AS tenure_days,
    age, gender, marital_status, customer_language,
    sum(sign * ln(1 + greatest(0, COLUMNS(
        '^(recharge_amount|mou_onnet|data_trafic_volume|total_data_revenu_amount|revenu_furfait_data_dinar)$'
    )))) AS '\1_delta',
    if(churn_date <= snapshot_date + 90, 1, 0) AS label, snapshot_date, window_days
FROM observed
GROUP BY ALL
