-- uses: clean_usage, clean_bundles
SELECT u.subscriber_id, u.period_date, u.* EXCLUDE (subscriber_id, period_date),
    coalesce(b.revenu_furfait_data_dinar, 0) AS revenu_furfait_data_dinar
FROM (
    FROM (SELECT DISTINCT * EXCLUDE (period_id) FROM clean_usage)
    QUALIFY count(*) OVER (PARTITION BY subscriber_id, period_date) = 1
) u LEFT JOIN (
    FROM (SELECT DISTINCT * FROM clean_bundles) QUALIFY count(*) OVER (PARTITION BY subscriber_id, period_date) = 1
) b ON u.subscriber_id IS NOT DISTINCT FROM b.subscriber_id AND u.period_date IS NOT DISTINCT FROM b.period_date
