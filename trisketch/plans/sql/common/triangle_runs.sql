-- Triangle figures of every run of every valid graph setting.
WITH el AS (SELECT DISTINCT graph_id, file_name, line_no, line FROM edge_lines),
pv AS (
  SELECT graph_id, file_name, line_no, line, t, len(fs) AS nf,
         trim(fs[1], ' ' || chr(9)) AS f1, trim(fs[2], ' ' || chr(9)) AS f2
  FROM (SELECT *, string_split(t, ',') AS fs FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS t FROM el))
),
ty AS (
  SELECT *, CASE WHEN nf = 2 AND regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS u,
            CASE WHEN nf = 2 AND regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS v
  FROM pv
),
vl AS (SELECT graph_id, file_name, line_no, u, v FROM ty WHERE t <> '' AND u IS NOT NULL AND v IS NOT NULL),
hp AS (SELECT DISTINCT family_id, j, a, b FROM hash_params),
gs AS (
  SELECT st.* FROM graph_settings st
  WHERE method IN ('color', 'independent', 'partition', 'exact') AND colors >= 1 AND repetitions >= 1
    AND graph_id IN (SELECT graph_id FROM graphs)
    AND (SELECT count(DISTINCT j) FROM hp WHERE hp.family_id = st.family_id AND hp.j >= 0 AND hp.j < st.repetitions) = st.repetitions
),
raw AS (SELECT graph_id, u, v FROM edges UNION ALL SELECT graph_id, u, v FROM vl),
c AS (SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v FROM raw WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v),
tri AS (
  SELECT e1.graph_id, e1.u AS x, e1.v AS y, e2.v AS z FROM c e1
  JOIN c e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN c e3 ON e1.graph_id = e3.graph_id AND e1.u = e3.u AND e2.v = e3.v
),
er AS (
  SELECT graph_id, sum(n)::BIGINT AS edges FROM (
    SELECT graph_id, count(*) AS n FROM edges WHERE u IS NOT NULL AND v IS NOT NULL GROUP BY ALL
    UNION ALL SELECT graph_id, count(*) FROM vl GROUP BY ALL) GROUP BY ALL
),
cruns AS (SELECT gs.setting_id, gs.graph_id, gs.colors, hp.j AS run, hp.a, hp.b FROM gs JOIN hp USING (family_id) WHERE gs.method = 'color' AND hp.j < gs.repetitions),
cest AS (
  SELECT r.setting_id, r.graph_id, r.run, (COALESCE(m.n, 0) * r.colors * r.colors)::BIGINT AS estimate FROM cruns r LEFT JOIN (
    SELECT r.setting_id, r.run, count(*) AS n FROM cruns r JOIN tri USING (graph_id)
    WHERE ((r.a * (((x % 8191) + 8191) % 8191) + r.b) % 8191 % r.colors) = ((r.a * (((y % 8191) + 8191) % 8191) + r.b) % 8191 % r.colors) AND ((r.a * (((y % 8191) + 8191) % 8191) + r.b) % 8191 % r.colors) = ((r.a * (((z % 8191) + 8191) % 8191) + r.b) % 8191 % r.colors)
    GROUP BY ALL) m USING (setting_id, run)
),
cmed AS (SELECT setting_id, graph_id, quantile_cont(estimate::DOUBLE, 0.5) AS median FROM cest GROUP BY ALL),
iruns AS (
  SELECT gs.setting_id, gs.graph_id, gs.colors, r.run, CAST(gs.salt AS VARCHAR) || '/' || CAST(r.run AS VARCHAR) AS seed
  FROM gs, LATERAL (SELECT unnest(range(0, gs.repetitions)) AS run) r WHERE gs.method = 'independent'
),
iest AS (
  SELECT r.setting_id, r.graph_id, r.run, (COALESCE(m.n, 0) * r.colors * r.colors)::BIGINT AS estimate FROM iruns r LEFT JOIN (
    SELECT r.setting_id, r.run, count(*) AS n FROM iruns r JOIN tri USING (graph_id)
    WHERE (CAST('0x' || substr(md5(r.seed || ':' || CAST(x AS VARCHAR)), 1, 8) AS BIGINT) % r.colors) = (CAST('0x' || substr(md5(r.seed || ':' || CAST(y AS VARCHAR)), 1, 8) AS BIGINT) % r.colors)
      AND (CAST('0x' || substr(md5(r.seed || ':' || CAST(y AS VARCHAR)), 1, 8) AS BIGINT) % r.colors) = (CAST('0x' || substr(md5(r.seed || ':' || CAST(z AS VARCHAR)), 1, 8) AS BIGINT) % r.colors)
    GROUP BY ALL) m USING (setting_id, run)
),
imed AS (SELECT setting_id, graph_id, quantile_cont(estimate::DOUBLE, 0.5) AS median FROM iest GROUP BY ALL),
pest AS (
  SELECT p.setting_id, (COALESCE(m.n, 0) * p.colors * p.colors)::BIGINT AS estimate
  FROM (SELECT * FROM gs WHERE method IN ('partition', 'independent')) p LEFT JOIN (
    SELECT p.setting_id, count(*) AS n FROM gs p JOIN tri USING (graph_id)
    WHERE (CAST('0x' || substr(md5(CAST(p.salt AS VARCHAR) || ':' || CAST(x AS VARCHAR) || ':' || CAST(y AS VARCHAR)), 1, 8) AS BIGINT) % p.colors) = (CAST('0x' || substr(md5(CAST(p.salt AS VARCHAR) || ':' || CAST(y AS VARCHAR) || ':' || CAST(z AS VARCHAR)), 1, 8) AS BIGINT) % p.colors)
      AND (CAST('0x' || substr(md5(CAST(p.salt AS VARCHAR) || ':' || CAST(y AS VARCHAR) || ':' || CAST(z AS VARCHAR)), 1, 8) AS BIGINT) % p.colors) = (CAST('0x' || substr(md5(CAST(p.salt AS VARCHAR) || ':' || CAST(x AS VARCHAR) || ':' || CAST(z AS VARCHAR)), 1, 8) AS BIGINT) % p.colors)
    GROUP BY ALL) m USING (setting_id)
),
tc AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY ALL),
fig AS (
  SELECT setting_id, median AS triangles FROM cmed
  UNION ALL SELECT setting_id, median FROM imed
  UNION ALL SELECT pest.setting_id, estimate::DOUBLE FROM pest JOIN gs USING (setting_id) WHERE gs.method = 'partition'
  UNION ALL SELECT gs.setting_id, COALESCE(tc.n, 0)::DOUBLE FROM gs LEFT JOIN tc USING (graph_id) WHERE gs.method = 'exact'
)
