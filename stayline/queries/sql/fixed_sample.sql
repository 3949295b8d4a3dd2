-- uses: split_train_test
SELECT subscriber_id, row_number() OVER (ORDER BY md5('42:' || subscriber_id), subscriber_id)::INT AS draw_no, label
FROM split_train_test
WHERE split = 'test'
QUALIFY draw_no <= 150
