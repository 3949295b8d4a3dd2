-- uses: observed_subscribers
SELECT subscriber_id, COLUMNS('_(mean|sum|observed)$') FROM observed_subscribers WHERE window_days = 90
