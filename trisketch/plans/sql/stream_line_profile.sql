-- Line quality and redelivery per stream.
WITH t AS (
  SELECT *, list_filter(string_split_regex(line, '[ \t]+'), lambda x: x <> '') AS toks FROM stream_lines
), c AS (
  SELECT stream_id, seq, sent_at, len(toks) AS n_tokens,
         len(list_filter(toks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS n_items
  FROM t
)
SELECT stream_id, count(*) AS lines, count(*) FILTER (WHERE n_tokens = 0) AS blank_lines,
       count(*) FILTER (WHERE n_tokens > 0 AND n_items = 0) AS junk_lines,
       count(*) FILTER (WHERE n_items >= 2) AS multi_item_lines,
       sum(n_tokens - n_items)::BIGINT AS invalid_tokens, count(DISTINCT seq) AS sent_lines,
       count(*) - count(DISTINCT seq) AS redelivered, count(*) FILTER (WHERE sent_at IS NULL) AS sent_at_missing
FROM c GROUP BY stream_id
