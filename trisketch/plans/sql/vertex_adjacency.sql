-- Sorted neighbour list and degree of every vertex of the simple graph.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), ends AS (
  SELECT graph_id, u AS vertex, v AS other FROM c UNION ALL SELECT graph_id, v, u FROM c
)
SELECT graph_id, vertex, list_sort(list(other)) AS neighbors, count(*)::INT AS degree
FROM ends GROUP BY graph_id, vertex
