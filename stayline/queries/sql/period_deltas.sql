-- uses: build_snapshot
SELECT subscriber_id, COLUMNS('_delta$') FROM build_snapshot
