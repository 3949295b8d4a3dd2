-- uses: parsed_periods
WITH finite AS (
    SELECT subscriber_id, period_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE (subscriber_id, period_id)))
        THEN COLUMNS(* EXCLUDE (subscriber_id, period_id)) END AS '\0'
    FROM monthly_agg
)
SELECT finite.* REPLACE (
    CASE WHEN mou_onnet <= 44640 THEN mou_onnet END AS mou_onnet,
    CASE WHEN mou_offnet_mobile <= 44640 THEN mou_offnet_mobile END AS mou_offnet_mobile,
    CASE WHEN mou_offnet_fix <= 44640 THEN mou_offnet_fix END AS mou_offnet_fix,
    CASE WHEN mou_international <= 44640 THEN mou_international END AS mou_international,
    CASE WHEN data_trafic_volume > 1e11 THEN NULL ELSE coalesce(data_trafic_volume, 0) END AS data_trafic_volume,
    coalesce(total_voice_revenu_amount, 0) AS total_voice_revenu_amount,
    coalesce(total_data_revenu_amount, 0) AS total_data_revenu_amount
), period_date
FROM finite LEFT JOIN parsed_periods ON text = period_id
