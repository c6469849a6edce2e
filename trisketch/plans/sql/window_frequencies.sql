-- Item frequencies per stream and minute of sending time, without lines whose minute ended ten minutes or more before they arrived.
WITH it AS (
  SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS item
  FROM (SELECT *, unnest(string_split_regex(line, '[ \t]+')) AS token FROM stream_lines)
)
SELECT stream_id, date_trunc('minute', sent_at) AS window_start, item, count(*) AS freq FROM it
WHERE item IS NOT NULL AND date_trunc('minute', sent_at) + INTERVAL 1 MINUTE > batch_time - INTERVAL 10 MINUTE GROUP BY ALL
