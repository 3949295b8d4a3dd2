-- uses: linear_contributions, split_train_test
WITH background AS (
    SELECT term, avg(contribution) AS expected
    FROM linear_contributions JOIN split_train_test USING (subscriber_id)
    WHERE split = 'train'
    GROUP BY term
)
SELECT subscriber_id, feature, sum(contribution - expected) AS shap_value,
    (SELECT sum(expected) FROM background) AS base_value
FROM linear_contributions JOIN background USING (term)
WHERE kind <> 'intercept'
GROUP BY subscriber_id, feature
