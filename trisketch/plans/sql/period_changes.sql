-- The top_k items of each setting whose frequency changed most between neighbouring ten-minute periods.
WITH hp AS (SELECT DISTINCT family_id, j, a, b, ga, gb FROM hash_params),
s AS (
  SELECT st.* FROM stream_settings st
  WHERE depth >= 1 AND width >= 1 AND lo <= hi AND top_k >= 1 AND (stop_after IS NULL OR stop_after >= 1)
    AND (SELECT count(DISTINCT j) FROM hp WHERE hp.family_id = st.family_id AND hp.j >= 0 AND hp.j < st.depth) = st.depth
),
src AS (SELECT * FROM stream_lines),
tok AS (
  SELECT seq, stream_id, batch_time, unnest(t) AS token, unnest(range(1, len(t) + 1)) AS pos
  FROM (SELECT *, list_filter(string_split_regex(line, '[ \t]+'), lambda x: x <> '') AS t FROM src)
),
it AS (
  SELECT seq, stream_id, batch_time, pos::INT AS pos, token,
         CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS item
  FROM tok
),
items AS (SELECT seq, stream_id, batch_time, pos, item FROM it WHERE item IS NOT NULL),
n AS (SELECT stream_id, time_bucket(INTERVAL 10 MINUTE, batch_time) AS p, item, count(*) AS freq FROM items GROUP BY ALL),
seen AS (SELECT DISTINCT stream_id, time_bucket(INTERVAL 10 MINUTE, batch_time) AS p FROM stream_lines),
cmp AS (SELECT a.* FROM seen a JOIN seen b ON a.stream_id = b.stream_id AND a.p = b.p + INTERVAL 10 MINUTE),
ch AS (
  SELECT stream_id, p, item, sum(f)::BIGINT AS freq, sum(g)::BIGINT AS previous_freq FROM (
    SELECT stream_id, p, item, freq AS f, 0 AS g FROM n UNION ALL SELECT stream_id, p + INTERVAL 10 MINUTE, item, 0, freq FROM n)
  GROUP BY ALL HAVING sum(f) <> sum(g)
),
r AS (
  SELECT setting_id, p AS period_start, row_number() OVER (PARTITION BY setting_id, p ORDER BY abs(freq - previous_freq) DESC, item)::INT AS rank,
         item, freq, previous_freq, top_k
  FROM ch JOIN cmp USING (stream_id, p) JOIN s USING (stream_id) WHERE item BETWEEN lo AND hi
)
SELECT setting_id, period_start, rank, item, freq, previous_freq FROM r WHERE rank <= top_k
