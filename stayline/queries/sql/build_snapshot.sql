-- uses: all_snapshots
SELECT * EXCLUDE (window_days) FROM all_snapshots WHERE window_days = 90
