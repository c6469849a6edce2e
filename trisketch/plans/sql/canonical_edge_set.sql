-- Simple undirected edge set of every graph, u < v.
SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
