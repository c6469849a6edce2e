-- Lines, valid tokens and invalid tokens per stream and batch.
WITH t AS (
  SELECT *, list_filter(string_split_regex(line, '[ \t]+'), lambda x: x <> '') AS toks FROM stream_lines
), c AS (
  SELECT stream_id, batch_time, len(toks) AS n_tokens,
         len(list_filter(toks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS n_items
  FROM t
)
SELECT stream_id, batch_time, count(*) AS lines, sum(n_items)::BIGINT AS items, sum(n_tokens - n_items)::BIGINT AS invalid
FROM c GROUP BY ALL
