-- The id of every row of the four raw tables.
SELECT 'churn_status' AS source, subscriber_id FROM churn_status
UNION ALL SELECT 'sociodemo', subscriber_id FROM sociodemo
UNION ALL SELECT 'monthly_agg', subscriber_id FROM monthly_agg
UNION ALL SELECT 'data_bundle', subscriber_id FROM data_bundle
