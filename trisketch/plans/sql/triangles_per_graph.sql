-- Triangles of the simple graph of every graph present in edges.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), t AS (
  SELECT e1.graph_id, count(*) AS n FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v
  GROUP BY e1.graph_id
)
SELECT g.graph_id, COALESCE(t.n, 0)::BIGINT AS triangles FROM (SELECT DISTINCT graph_id FROM edges) g LEFT JOIN t USING (graph_id)
