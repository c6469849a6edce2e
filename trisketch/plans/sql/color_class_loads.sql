-- Monochromatic canonical edges per graph, run j < 5 of family 1 and colour (C = 4).
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), h AS (SELECT j, a, b FROM hash_params WHERE family_id = 1 AND j < 5),
k AS (
  SELECT graph_id, j, ((a * (((u % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT AS cu,
         ((a * (((v % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT AS cv FROM c, h
)
SELECT graph_id, j::INT AS run, cu AS color, count(*) AS edges FROM k WHERE cu = cv GROUP BY ALL
