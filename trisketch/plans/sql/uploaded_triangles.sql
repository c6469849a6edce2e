-- What every uploaded file adds to its graph: an edge belongs to the first file that has it, a triangle to the last file of its edges.
WITH el AS (SELECT graph_id, file_name, string_split(trim(line, ' ' || chr(9) || chr(13)), ',') AS fs FROM edge_lines),
pe AS (SELECT graph_id, file_name, trim(fs[1], ' ' || chr(9)) AS a, trim(fs[2], ' ' || chr(9)) AS b FROM el WHERE len(fs) = 2),
ty AS (
  SELECT graph_id, file_name, TRY_CAST(a AS BIGINT) AS u, TRY_CAST(b AS BIGINT) AS v FROM pe
  WHERE regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
),
c AS (
  SELECT graph_id, least(u, v) AS u, greatest(u, v) AS v, min(file_name) AS f FROM ty
  WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v GROUP BY ALL
),
t AS (
  SELECT e1.graph_id, greatest(e1.f, e2.f, e3.f) AS file_name, count(*) AS n FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v GROUP BY ALL
),
n AS (SELECT graph_id, f AS file_name, count(*) AS n FROM c GROUP BY ALL)
SELECT graph_id, file_name, COALESCE(n.n, 0)::BIGINT AS new_edges, COALESCE(t.n, 0)::BIGINT AS new_triangles,
       sum(COALESCE(t.n, 0)) OVER (PARTITION BY graph_id ORDER BY file_name)::BIGINT AS triangles
FROM (SELECT DISTINCT graph_id, file_name FROM edge_lines) LEFT JOIN n USING (graph_id, file_name) LEFT JOIN t USING (graph_id, file_name)
