-- The model's output for each id in given, whose features replace the template's defaults.
WITH RECURSIVE walk AS (
    SELECT id, unnest((SELECT list(DISTINCT root_id) FROM model_nodes)) AS node_id FROM (SELECT DISTINCT id FROM given)
    UNION ALL
    SELECT w.id,
           CASE WHEN coalesce(isnan(if(g.feature IS NULL, default_value, g.value)), true) THEN missing_id
                WHEN if(g.feature IS NULL, default_value, g.value) < threshold THEN yes_id ELSE no_id END
    FROM walk w
    JOIN model_nodes n ON n.node_id = w.node_id AND NOT is_leaf
    JOIN feature_template t ON t.feature = n.feature
    LEFT JOIN given g ON g.id = w.id AND g.feature = n.feature
)
SELECT id, sum(leaf_value) AS output, round(sum(leaf_value), 3) AS score
FROM walk JOIN model_nodes USING (node_id)
WHERE is_leaf
GROUP BY id
