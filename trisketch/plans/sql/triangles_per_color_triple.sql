-- Triangles per graph and sorted colour triple, colours h(x; a, b, 4) with hash row (1, 0).
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), h AS (SELECT a, b FROM hash_params WHERE family_id = 1 AND j = 0),
t AS (
  SELECT e1.graph_id, e1.u AS x, e1.v AS y, e2.v AS z FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v
)
SELECT graph_id,
       list_sort([((a * (((x % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT,
                  ((a * (((y % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT,
                  ((a * (((z % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT]) AS triple,
       count(*) AS triangles
FROM t, h GROUP BY ALL
