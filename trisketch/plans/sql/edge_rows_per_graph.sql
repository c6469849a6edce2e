-- Rows with both ends set, per registered graph.
SELECT g.graph_id, COALESCE(c.n, 0)::BIGINT AS edges
FROM graphs g LEFT JOIN (
  SELECT graph_id, count(*) AS n FROM edges WHERE u IS NOT NULL AND v IS NOT NULL GROUP BY graph_id
) c USING (graph_id)
