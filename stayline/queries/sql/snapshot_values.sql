-- One row per active subscriber and snapshot column, with the value as text.
-- uses: build_snapshot
SELECT subscriber_id, feature, text
FROM (SELECT subscriber_id, COLUMNS(* EXCLUDE (subscriber_id))::VARCHAR FROM build_snapshot)
UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (subscriber_id))))
