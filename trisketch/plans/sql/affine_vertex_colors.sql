-- Colour h(x; a, b, 4) of every vertex with hash row (family 1, j 0).
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), vx AS (SELECT graph_id, u AS vertex FROM c UNION SELECT graph_id, v FROM c),
h AS (SELECT a, b FROM hash_params WHERE family_id = 1 AND j = 0)
SELECT graph_id, vertex, ((a * (((vertex % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT AS color FROM vx, h
