-- uses: parsed_lifecycle, clean_usage
WITH dated AS (
    SELECT *, (SELECT max(period_date)::TIMESTAMP FROM clean_usage) AS as_of FROM parsed_lifecycle
), spans(gap, is_churn, opens, closes) AS (
    SELECT 'inactivity_days', is_churn, last_call_date, as_of FROM dated
    UNION ALL SELECT 'activation_to_churn_days', is_churn, date_activation, churn_date FROM dated WHERE is_churn
    UNION ALL SELECT 'churn_to_reference_days', is_churn, churn_date, as_of FROM dated WHERE is_churn
)
SELECT gap, is_churn, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, max(x) AS max_value
FROM (SELECT *, floor((epoch_us(closes) - epoch_us(opens)) / 86400e6) AS x FROM spans)
GROUP BY ALL
