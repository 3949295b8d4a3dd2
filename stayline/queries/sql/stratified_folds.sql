-- uses: split_train_test
SELECT subscriber_id, label,
    ((row_number() OVER (PARTITION BY label ORDER BY md5('42:' || subscriber_id), subscriber_id) - 1) % 5)::INT AS fold
FROM split_train_test
WHERE split = 'train'
