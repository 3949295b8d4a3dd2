-- uses: build_snapshot
SELECT subscriber_id, last_call_month, least(DATE '2024-12-01' - last_day(last_call_month), 91) AS safe_days,
    days_since_last_call, coalesce(last_call_date >= TIMESTAMP '2024-12-01', false) AS sees_future
FROM build_snapshot JOIN subscriber_static USING (subscriber_id) LEFT JOIN (
    SELECT subscriber_id, max(period_date) AS last_call_month
    FROM monthly_usage
    WHERE period_date < DATE '2024-12-01'
        AND (mou_onnet > 0 OR mou_offnet_mobile > 0 OR mou_offnet_fix > 0 OR mou_international > 0)
    GROUP BY subscriber_id
) USING (subscriber_id)
