-- Status of every setting in a run of all settings.
WITH hp AS (SELECT DISTINCT family_id, j FROM hash_params),
g AS (
  SELECT setting_id, concat_ws('; ',
    CASE WHEN NOT COALESCE(method IN ('color', 'independent', 'partition', 'exact'), false) THEN 'method must be one of color, independent, partition, exact' END,
    CASE WHEN NOT COALESCE(colors >= 1, false) THEN 'colors must be at least 1' END,
    CASE WHEN NOT COALESCE(repetitions >= 1, false) THEN 'repetitions must be at least 1' END,
    CASE WHEN graph_id NOT IN (SELECT graph_id FROM graphs) THEN 'graph_id is not a registered graph' END,
    CASE WHEN (SELECT count(*) FROM hp WHERE hp.family_id = st.family_id AND hp.j >= 0 AND hp.j < st.repetitions) <> st.repetitions THEN 'hash family lacks rows 0..repetitions-1' END) AS r
  FROM graph_settings st
),
s AS (
  SELECT setting_id, concat_ws('; ',
    CASE WHEN NOT COALESCE(depth >= 1, false) THEN 'depth must be at least 1' END,
    CASE WHEN (SELECT count(*) FROM hp WHERE hp.family_id = st.family_id AND hp.j >= 0 AND hp.j < st.depth) <> st.depth THEN 'hash family lacks rows 0..depth-1' END,
    CASE WHEN NOT COALESCE(width >= 1, false) THEN 'width must be at least 1' END,
    CASE WHEN NOT COALESCE(lo <= hi, false) THEN 'lo must not exceed hi' END,
    CASE WHEN NOT COALESCE(top_k >= 1, false) THEN 'top_k must be at least 1' END,
    CASE WHEN NOT (stop_after IS NULL OR stop_after >= 1) THEN 'stop_after must be null or at least 1' END) AS r
  FROM stream_settings st
),
v AS (
  SELECT 'graph' AS kind, setting_id, r = '' AS valid, NULLIF(r, '') AS reason FROM g
  UNION ALL SELECT 'stream', setting_id, r = '', NULLIF(r, '') FROM s
)
SELECT kind, setting_id, CASE WHEN valid THEN 'done' ELSE 'rejected' END AS status FROM v
