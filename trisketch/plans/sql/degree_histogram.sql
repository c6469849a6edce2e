-- Vertices per degree of every graph's simple graph.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), d AS (
  SELECT graph_id, vertex, count(*) AS degree FROM (SELECT graph_id, u AS vertex FROM c UNION ALL SELECT graph_id, v FROM c)
  GROUP BY ALL
)
SELECT graph_id, degree, count(*) AS vertices FROM d GROUP BY ALL
