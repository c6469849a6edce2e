-- Triangles, wedges and 3 * triangles / wedges per graph present in edges.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), t AS (
  SELECT e1.graph_id, count(*) AS n FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v
  GROUP BY e1.graph_id
), d AS (
  SELECT graph_id, vertex, count(*) AS degree FROM (SELECT graph_id, u AS vertex FROM c UNION ALL SELECT graph_id, v FROM c)
  GROUP BY ALL
), w AS (SELECT graph_id, sum(degree::HUGEINT * (degree - 1) // 2) AS wedges FROM d GROUP BY ALL)
SELECT g.graph_id, COALESCE(t.n, 0)::BIGINT AS triangles, COALESCE(w.wedges, 0)::DECIMAL(38,0) AS wedges,
       CASE WHEN COALESCE(w.wedges, 0) > 0 THEN 3.0 * COALESCE(t.n, 0) / w.wedges::DOUBLE END AS transitivity
FROM (SELECT DISTINCT graph_id FROM edges) g LEFT JOIN t USING (graph_id) LEFT JOIN w USING (graph_id)
