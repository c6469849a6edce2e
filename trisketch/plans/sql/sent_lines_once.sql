-- Earliest delivery of every (stream, seq) with its delivery count.
SELECT seq, stream_id, batch_time, sent_at, line, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY stream_id, seq ORDER BY batch_time) AS rn,
         count(*) OVER (PARTITION BY stream_id, seq) AS deliveries
  FROM stream_lines
) WHERE rn = 1
