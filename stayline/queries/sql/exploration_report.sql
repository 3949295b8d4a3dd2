-- uses: subscriber_static, monthly_usage
SELECT * FROM (
    SELECT count(*) AS n_subscribers, count(*) FILTER (is_churn) AS n_churn,
        count(*) FILTER (NOT is_churn) AS n_no_churn, avg(is_churn::INT) AS churn_rate,
        min(date_activation) AS first_activation, max(date_activation) AS last_activation,
        min(churn_date) AS first_churn, max(churn_date) AS last_churn
    FROM subscriber_static
) POSITIONAL JOIN (
    SELECT count(*) AS n_usage_rows, count(DISTINCT subscriber_id) AS n_usage_subscribers,
        count(DISTINCT period_date) AS n_periods, min(period_date) AS first_period, max(period_date) AS last_period
    FROM monthly_usage
)
