-- Per uploaded file: distinct lines, and how many are blank, valid and invalid.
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
vl AS (SELECT graph_id, file_name, line_no, u, v FROM ty WHERE t <> '' AND u IS NOT NULL AND v IS NOT NULL)
SELECT graph_id, file_name, count(*) AS lines, count(*) FILTER (WHERE t = '') AS blank,
       count(*) FILTER (WHERE t <> '' AND u IS NOT NULL AND v IS NOT NULL) AS valid,
       count(*) FILTER (WHERE t <> '' AND (u IS NULL OR v IS NULL)) AS invalid
FROM ty GROUP BY graph_id, file_name
