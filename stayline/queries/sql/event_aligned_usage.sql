-- uses: subscriber_static, monthly_usage
SELECT monthly_usage.* EXCLUDE (revenu_furfait_data_dinar), churn_date,
    floor((epoch_us(churn_date) - epoch_us(period_date::TIMESTAMP)) / 86400e6)::BIGINT AS days_before_churn
FROM monthly_usage JOIN subscriber_static USING (subscriber_id)
WHERE churn_date IS NOT NULL
