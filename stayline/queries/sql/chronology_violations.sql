-- uses: parsed_lifecycle
SELECT earlier_column, later_column, count(is_reversed) AS n_both, count(*) FILTER (is_reversed) AS n_violations,
    avg(is_reversed::INT) AS violation_share
FROM parsed_lifecycle, LATERAL (VALUES
    ('date_activation', 'first_call_date', date_activation > first_call_date),
    ('first_call_date', 'last_call_date', first_call_date > last_call_date),
    ('date_activation', 'first_recharge_date', date_activation > first_recharge_date),
    ('date_activation', 'churn_date', date_activation > churn_date),
    ('last_call_date', 'churn_date', last_call_date > churn_date)
) pairs(earlier_column, later_column, is_reversed)
GROUP BY ALL
