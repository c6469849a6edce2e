-- Bursts of each item per stream: occurrences sent at most a minute after the one before.
WITH it AS (
  SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS item
  FROM (SELECT *, unnest(string_split_regex(line, '[ \t]+')) AS token FROM stream_lines)
)
, o AS (
  SELECT stream_id, item, sent_at, sent_at > lag(sent_at) OVER (PARTITION BY stream_id, item ORDER BY sent_at) + INTERVAL 1 MINUTE AS opens
  FROM it WHERE item IS NOT NULL AND batch_time <= sent_at + INTERVAL 10 MINUTE
), n AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY stream_id, item ORDER BY sent_at) AS session FROM o)
SELECT stream_id, item, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS freq FROM n GROUP BY stream_id, item, session
