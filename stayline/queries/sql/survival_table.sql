-- uses: subscriber_static
SELECT subscriber_id,
    floor((epoch_us(if(is_churn, churn_date, censor_date)) - epoch_us(date_activation)) / 86400e6)::BIGINT AS duration,
    is_churn::INT AS event, censor_date
FROM (SELECT *, max(greatest(churn_date, last_call_date)) OVER () AS censor_date FROM subscriber_static)
WHERE duration >= 0
