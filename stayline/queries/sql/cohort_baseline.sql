-- uses: subscriber_static, monthly_usage
SELECT period_date,
    avg(recharge_amount) FILTER (NOT is_churn) AS recharge_amount_no_churn,
    avg(recharge_amount) FILTER (is_churn) AS recharge_amount_churn,
    avg(number_of_recharges) FILTER (NOT is_churn) AS number_of_recharges_no_churn,
    avg(number_of_recharges) FILTER (is_churn) AS number_of_recharges_churn,
    avg(mou_onnet) FILTER (NOT is_churn) AS mou_onnet_no_churn,
    avg(mou_onnet) FILTER (is_churn) AS mou_onnet_churn,
    avg(data_trafic_volume) FILTER (NOT is_churn) AS data_trafic_volume_no_churn,
    avg(data_trafic_volume) FILTER (is_churn) AS data_trafic_volume_churn
FROM monthly_usage JOIN subscriber_static USING (subscriber_id)
WHERE period_date IS NOT NULL
GROUP BY period_date
