-- 16 times the triangles whose vertices share their md5('42:' || x) colour mod 4.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), t AS (
  SELECT e1.graph_id, e1.u AS x, e1.v AS y, e2.v AS z FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v
), k AS (
  SELECT graph_id,
         CAST('0x' || substr(md5('42:' || CAST(x AS VARCHAR)), 1, 8) AS BIGINT) % 4 AS cx,
         CAST('0x' || substr(md5('42:' || CAST(y AS VARCHAR)), 1, 8) AS BIGINT) % 4 AS cy,
         CAST('0x' || substr(md5('42:' || CAST(z AS VARCHAR)), 1, 8) AS BIGINT) % 4 AS cz FROM t
), m AS (SELECT graph_id, count(*) AS n FROM k WHERE cx = cy AND cy = cz GROUP BY ALL)
SELECT g.graph_id, (COALESCE(m.n, 0) * 16)::BIGINT AS estimate
FROM (SELECT DISTINCT graph_id FROM edges) g LEFT JOIN m USING (graph_id)
