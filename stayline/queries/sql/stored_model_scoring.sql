-- uses: linear_contributions
WITH RECURSIVE walk(subscriber_id, node_id) AS (
    SELECT subscriber_id, unnest((SELECT list(node_id) FROM tree_nodes WHERE is_root)) FROM build_snapshot
    UNION ALL
    SELECT subscriber_id, if(CASE WHEN text IS NULL THEN null_left WHEN kind = 'numeric' THEN text::DOUBLE <= threshold
        ELSE list_contains(left_levels, text) END, left_id, right_id)
    FROM walk JOIN tree_nodes USING (node_id) JOIN snapshot_values USING (subscriber_id, feature)
    WHERE kind <> 'leaf'
)
SELECT subscriber_id, model, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS p
FROM (
    SELECT subscriber_id, model, leaf_value FROM walk JOIN tree_nodes USING (node_id) WHERE kind = 'leaf'
    UNION ALL SELECT subscriber_id, 'stored_linear', contribution FROM linear_contributions
)
GROUP BY subscriber_id, model
