-- uses: subscriber_static, monthly_usage
SELECT *, quantile_cont(inactivity_days, 0.25) OVER class AS class_p25,
    quantile_cont(inactivity_days, 0.5) OVER class AS class_p50,
    quantile_cont(inactivity_days, 0.75) OVER class AS class_p75
FROM (
    SELECT subscriber_id, is_churn, floor(
        ((SELECT epoch_us(max(period_date)::TIMESTAMP) FROM monthly_usage) - epoch_us(last_call_date)) / 86400e6
    )::BIGINT AS inactivity_days
    FROM subscriber_static
)
WINDOW class AS (PARTITION BY is_churn)
