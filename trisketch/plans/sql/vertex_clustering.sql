-- Degree, triangles and clustering coefficient of every vertex of every registered graph.
WITH el AS (SELECT graph_id, string_split(trim(line, ' ' || chr(9) || chr(13)), ',') AS fs FROM edge_lines),
pe AS (SELECT graph_id, trim(fs[1], ' ' || chr(9)) AS a, trim(fs[2], ' ' || chr(9)) AS b FROM el WHERE len(fs) = 2),
ty AS (
  SELECT graph_id, TRY_CAST(a AS BIGINT) AS u, TRY_CAST(b AS BIGINT) AS v FROM pe
  WHERE regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
),
raw AS (
  SELECT e.* FROM edges e JOIN graphs USING (graph_id) WHERE form <> 'text'
  UNION ALL SELECT ty.* FROM ty JOIN graphs USING (graph_id) WHERE form = 'text'
),
c AS (SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v FROM raw WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v),
t AS (
  SELECT e1.graph_id, e1.u AS x, e1.v AS y, e2.v AS z FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v
),
n AS (SELECT graph_id, vertex, count(*) AS triangles FROM (SELECT graph_id, unnest([x, y, z]) AS vertex FROM t) GROUP BY ALL),
d AS (SELECT graph_id, vertex, count(*) AS degree FROM (SELECT graph_id, unnest([u, v]) AS vertex FROM c) GROUP BY ALL)
SELECT graph_id, vertex, degree, COALESCE(triangles, 0) AS triangles,
       CASE WHEN degree > 1 THEN COALESCE(triangles, 0) / (degree::DOUBLE * (degree - 1) / 2) END AS clustering
FROM d LEFT JOIN n USING (graph_id, vertex)
