-- uses: raw_ids
SELECT source, count(*) - count(subscriber_id) AS n_null_ids, count(DISTINCT subscriber_id) AS n_ids,
    count(DISTINCT subscriber_id) FILTER (subscriber_id IN (SELECT subscriber_id FROM churn_status)) AS n_shared,
    n_shared / (SELECT greatest(count(DISTINCT subscriber_id), 1) FROM churn_status) AS overlap_share
FROM raw_ids
GROUP BY source
