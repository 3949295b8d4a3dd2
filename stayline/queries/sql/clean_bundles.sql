-- uses: parsed_periods
SELECT subscriber_id, period_date,
    CASE WHEN isfinite(revenu_furfait_data_dinar) THEN revenu_furfait_data_dinar END AS revenu_furfait_data_dinar
FROM data_bundle LEFT JOIN parsed_periods ON text = periode
