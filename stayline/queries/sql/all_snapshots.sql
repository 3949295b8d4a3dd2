-- uses: observed_subscribers
SELECT * REPLACE (
    ln(1 + greatest(recharge_amount_mean, 0)) AS recharge_amount_mean,
    ln(1 + greatest(recharge_amount_sum, 0)) AS recharge_amount_sum,
    ln(1 + greatest(mou_onnet_mean, 0)) AS mou_onnet_mean,
    ln(1 + greatest(data_trafic_volume_mean, 0)) AS data_trafic_volume_mean,
    ln(1 + greatest(total_data_revenu_amount_mean, 0)) AS total_data_revenu_amount_mean,
    ln(1 + greatest(total_voice_revenu_amount_mean, 0)) AS total_voice_revenu_amount_mean,
    ln(1 + greatest(revenu_furfait_data_dinar_mean, 0)) AS revenu_furfait_data_dinar_mean
)
FROM observed_subscribers
