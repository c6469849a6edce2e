-- 16 times the triangles whose three edges share their md5('42:u:v') bucket mod 4.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), b AS (
  SELECT graph_id, u, v,
         CAST('0x' || substr(md5('42:' || CAST(u AS VARCHAR) || ':' || CAST(v AS VARCHAR)), 1, 8) AS BIGINT) % 4 AS bucket
  FROM c
), m AS (
  SELECT e1.graph_id, count(*) AS n FROM b e1
  JOIN b e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u AND e1.bucket = e2.bucket
  JOIN b e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v AND e1.bucket = e3.bucket
  GROUP BY e1.graph_id
)
SELECT g.graph_id, (COALESCE(m.n, 0) * 16)::BIGINT AS estimate
FROM (SELECT DISTINCT graph_id FROM edges) g LEFT JOIN m USING (graph_id)
