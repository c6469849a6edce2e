-- Canonical edges whose ends share the colour h(x; a, b, 4), hash row (family 1, j 0).
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), h AS (SELECT a, b FROM hash_params WHERE family_id = 1 AND j = 0),
k AS (
  SELECT graph_id, u, v, ((a * (((u % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT AS cu,
         ((a * (((v % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT AS cv FROM c, h
)
SELECT graph_id, u, v, cu AS color FROM k WHERE cu = cv
