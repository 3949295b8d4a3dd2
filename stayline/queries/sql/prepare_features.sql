-- uses: build_snapshot, split_train_test
WITH sides AS (
    SELECT subscriber_id, split, build_snapshot.* EXCLUDE (subscriber_id)
    FROM build_snapshot JOIN split_train_test USING (subscriber_id)
), train AS (
    SELECT * FROM sides WHERE split = 'train'
), filled AS (
    SELECT * EXCLUDE (label, snapshot_date) REPLACE (
        coalesce(age, (SELECT median(age) FROM train)) AS age,
        coalesce(gender, (SELECT gender FROM train GROUP BY 1 ORDER BY count(gender) DESC, 1 LIMIT 1)) AS gender,
        coalesce(
            marital_status, (SELECT marital_status FROM train GROUP BY 1 ORDER BY count(marital_status) DESC, 1 LIMIT 1)
        ) AS marital_status,
        coalesce(customer_language, 'Missing') AS customer_language
    ), (sides.age IS NULL)::INT AS age_was_missing, label, snapshot_date
    FROM sides
)
SELECT * REPLACE (
    if(bool_or(split = 'train') OVER (PARTITION BY gender), gender, NULL) AS gender,
    if(bool_or(split = 'train') OVER (PARTITION BY marital_status), marital_status, NULL) AS marital_status,
    if(bool_or(split = 'train') OVER (PARTITION BY customer_language), customer_language, NULL) AS customer_language
)
FROM filled
