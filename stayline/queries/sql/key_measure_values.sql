-- The non-null values of the three key usage measures.
-- uses: monthly_usage
SELECT measure, x
FROM (UNPIVOT monthly_usage ON recharge_amount, mou_onnet, data_trafic_volume INTO NAME measure VALUE x)
