-- Batches admitted per valid setting until the stop threshold.
WITH hp AS (SELECT DISTINCT family_id, j, a, b, ga, gb FROM hash_params),
s AS (
  SELECT st.* FROM stream_settings st
  WHERE depth >= 1 AND width >= 1 AND lo <= hi AND top_k >= 1 AND (stop_after IS NULL OR stop_after >= 1)
    AND (SELECT count(DISTINCT j) FROM hp WHERE hp.family_id = st.family_id AND hp.j >= 0 AND hp.j < st.depth) = st.depth
),
bsz AS (SELECT stream_id, batch_time, count(*) AS lines FROM stream_lines GROUP BY ALL),
adm AS (
  SELECT * FROM (
    SELECT s.setting_id, b.batch_time, b.lines, s.stop_after,
           COALESCE(sum(b.lines) OVER (PARTITION BY s.setting_id ORDER BY b.batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS lines_before
    FROM bsz b JOIN s USING (stream_id)
  ) WHERE stop_after IS NULL OR lines_before < stop_after
),
cut AS (SELECT setting_id, max(batch_time) AS cutoff FROM adm GROUP BY ALL),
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
paired AS (SELECT s.setting_id, s.lo, s.hi, items.* FROM items JOIN s USING (stream_id) JOIN cut ON cut.setting_id = s.setting_id AND items.batch_time <= cut.cutoff),
inr AS (SELECT * FROM paired WHERE item BETWEEN lo AND hi),
f AS (SELECT setting_id, item, count(*) AS freq FROM inr GROUP BY ALL),
blines AS (SELECT stream_id, batch_time, count(*) AS lines FROM src GROUP BY ALL),
slines AS (SELECT s.setting_id, sum(bl.lines) AS lines FROM blines bl JOIN s USING (stream_id) JOIN cut ON cut.setting_id = s.setting_id AND bl.batch_time <= cut.cutoff GROUP BY ALL),
cnt AS (SELECT setting_id, count(*) AS items, count(*) FILTER (WHERE item BETWEEN lo AND hi) AS in_range FROM paired GROUP BY ALL),
len AS (
  SELECT s.setting_id, COALESCE(sl.lines, 0)::BIGINT AS lines, COALESCE(c.items, 0)::BIGINT AS items,
         COALESCE(c.in_range, 0)::BIGINT AS in_range
  FROM s LEFT JOIN slines sl USING (setting_id) LEFT JOIN cnt c USING (setting_id)
),
rws AS (SELECT s.setting_id, hp.j, s.width, hp.a, hp.b, hp.ga, hp.gb FROM s JOIN hp USING (family_id) WHERE hp.j >= 0 AND hp.j < s.depth),
co AS (
  SELECT f.setting_id, f.item, r.j, ((r.a * (((f.item % 8191) + 8191) % 8191) + r.b) % 8191 % r.width)::INT AS bucket,
         (1 - 2 * ((r.ga * (((f.item % 8191) + 8191) % 8191) + r.gb) % 8191 % 2))::INT AS sign, f.freq
  FROM f JOIN rws r USING (setting_id)
),
cs AS (SELECT setting_id, j, bucket, sum(sign * freq)::BIGINT AS counter FROM co GROUP BY ALL),
cm AS (SELECT setting_id, j, bucket, sum(freq)::BIGINT AS counter FROM co GROUP BY ALL),
cse AS (SELECT co.setting_id, co.item, quantile_cont((co.sign * cs.counter)::DOUBLE, 0.5) AS estimate FROM co JOIN cs USING (setting_id, j, bucket) GROUP BY ALL),
cme AS (SELECT co.setting_id, co.item, min(cm.counter)::BIGINT AS estimate FROM co JOIN cm USING (setting_id, j, bucket) GROUP BY ALL),
rk AS (SELECT setting_id, freq, row_number() OVER (PARTITION BY setting_id ORDER BY freq DESC) AS rn, count(*) OVER (PARTITION BY setting_id) AS cnt FROM f),
kth AS (SELECT s.setting_id, k.freq AS kth FROM s LEFT JOIN rk k ON k.setting_id = s.setting_id AND k.rn = least(s.top_k, k.cnt)),
hh AS (SELECT f.setting_id, f.item, f.freq FROM f JOIN kth USING (setting_id) WHERE f.freq >= kth.kth),
dist AS (SELECT s.setting_id, COALESCE(d.n, 0)::BIGINT AS distinct_items FROM s LEFT JOIN (SELECT setting_id, count(*) AS n FROM f GROUP BY ALL) d USING (setting_id)),
f2 AS (
  SELECT len.setting_id, COALESCE(q.f2, 0)::DECIMAL(38,0) AS f2,
         CASE WHEN len.in_range > 0 THEN COALESCE(q.f2, 0)::DOUBLE / (len.in_range::DOUBLE * len.in_range::DOUBLE) END AS f2_normalised
  FROM len LEFT JOIN (SELECT setting_id, sum(freq::HUGEINT * freq) AS f2 FROM f GROUP BY ALL) q USING (setting_id)
),
f2e AS (
  SELECT len.setting_id, CASE WHEN len.in_range > 0 THEN COALESCE(q.sq, 0) / (len.in_range::DOUBLE * len.in_range::DOUBLE) END AS f2_estimate_normalised
  FROM len LEFT JOIN (SELECT setting_id, sum(estimate * estimate) AS sq FROM cse GROUP BY ALL) q USING (setting_id)
),
err AS (
  SELECT hh.setting_id, count(*) AS hitters,
         avg(abs(hh.freq - cse.estimate) / hh.freq) AS cs_error,
         avg(abs(hh.freq - cme.estimate)::DOUBLE / hh.freq) AS cm_error
  FROM hh JOIN cse USING (setting_id, item) JOIN cme USING (setting_id, item) GROUP BY ALL
)
SELECT setting_id, batch_time, lines, lines_before FROM adm
