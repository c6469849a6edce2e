-- 16 times the monochromatic triangles of each graph and run j < 5 of family 1 (C = 4).
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), h AS (SELECT j, a, b FROM hash_params WHERE family_id = 1 AND j < 5),
t AS (
  SELECT e1.graph_id, e1.u AS x, e1.v AS y, e2.v AS z FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v
), k AS (
  SELECT graph_id, j, ((a * (((x % 8191) + 8191) % 8191) + b) % 8191 % 4) AS cx,
         ((a * (((y % 8191) + 8191) % 8191) + b) % 8191 % 4) AS cy,
         ((a * (((z % 8191) + 8191) % 8191) + b) % 8191 % 4) AS cz FROM t, h
), m AS (SELECT graph_id, j, count(*) AS n FROM k WHERE cx = cy AND cy = cz GROUP BY ALL)
SELECT g.graph_id, h.j::INT AS run, (COALESCE(m.n, 0) * 16)::BIGINT AS estimate
FROM (SELECT DISTINCT graph_id FROM edges) g CROSS JOIN h LEFT JOIN m ON m.graph_id = g.graph_id AND m.j = h.j
