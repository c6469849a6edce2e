-- Raw-row profile and simple-graph size per registered graph.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), raw AS (
  SELECT graph_id, count(*) AS rows_,
         count(*) FILTER (WHERE u IS NULL OR v IS NULL) AS null_rows,
         count(*) FILTER (WHERE u = v) AS self_loops,
         count(*) FILTER (WHERE u <> v) AS proper_rows,
         max(CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN greatest(u, v) END) AS max_id
  FROM edges GROUP BY graph_id
), simple AS (SELECT graph_id, count(*) AS canonical FROM c GROUP BY graph_id),
verts AS (
  SELECT graph_id, count(*) AS vertices FROM (SELECT graph_id, u AS x FROM c UNION SELECT graph_id, v FROM c) GROUP BY graph_id
)
SELECT g.graph_id, COALESCE(rows_, 0)::BIGINT AS rows, COALESCE(null_rows, 0)::BIGINT AS null_rows,
       COALESCE(self_loops, 0)::BIGINT AS self_loops,
       (COALESCE(proper_rows, 0) - COALESCE(canonical, 0))::BIGINT AS repeated_rows,
       COALESCE(canonical, 0)::BIGINT AS canonical, COALESCE(vertices, 0)::BIGINT AS vertices, max_id
FROM graphs g LEFT JOIN raw USING (graph_id) LEFT JOIN simple USING (graph_id) LEFT JOIN verts USING (graph_id)
