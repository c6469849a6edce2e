-- Size of the join of each setting's stream with every other stream on the item, exact and from both Count Sketches.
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
n AS (SELECT stream_id, item, count(*) AS freq FROM items GROUP BY ALL),
f AS (SELECT s.setting_id, s.stream_id AS own, n.* FROM n JOIN s ON n.item BETWEEN s.lo AND s.hi),
pairs AS (SELECT s.setting_id, o.stream_id AS other_stream_id FROM s JOIN (SELECT DISTINCT stream_id FROM stream_lines) o ON o.stream_id <> s.stream_id),
ex AS (
  SELECT a.setting_id, b.stream_id AS other_stream_id, count(*) AS shared_items, sum(a.freq::HUGEINT * b.freq) AS join_size
  FROM f a JOIN f b ON a.setting_id = b.setting_id AND a.item = b.item AND a.stream_id = a.own AND b.stream_id <> b.own GROUP BY ALL
),
rws AS (SELECT s.setting_id, hp.j, s.width, hp.a, hp.b, hp.ga, hp.gb FROM s JOIN hp USING (family_id) WHERE hp.j >= 0 AND hp.j < s.depth),
cells AS (
  SELECT f.setting_id, own, stream_id, r.j, (r.a * (((item % 8191) + 8191) % 8191) + r.b) % 8191 % r.width AS bucket,
         sum((1 - 2 * ((r.ga * (((item % 8191) + 8191) % 8191) + r.gb) % 8191 % 2)) * freq) AS counter
  FROM f JOIN rws r USING (setting_id) GROUP BY ALL
),
sums AS (
  SELECT a.setting_id, b.stream_id AS other_stream_id, a.j, sum(a.counter::HUGEINT * b.counter::HUGEINT) AS product
  FROM cells a JOIN cells b ON a.setting_id = b.setting_id AND a.j = b.j AND a.bucket = b.bucket AND a.stream_id = a.own AND b.stream_id <> b.own GROUP BY ALL
),
est AS (
  SELECT p.setting_id, p.other_stream_id, quantile_cont(COALESCE(product, 0)::DOUBLE, 0.5) AS estimate
  FROM pairs p JOIN rws USING (setting_id) LEFT JOIN sums ON sums.setting_id = p.setting_id AND sums.other_stream_id = p.other_stream_id AND sums.j = rws.j
  GROUP BY ALL
)
SELECT setting_id, other_stream_id, COALESCE(shared_items, 0)::BIGINT AS shared_items, COALESCE(join_size, 0)::DECIMAL(38,0) AS join_size, estimate
FROM pairs LEFT JOIN ex USING (setting_id, other_stream_id) JOIN est USING (setting_id, other_stream_id)
