-- Rows per stream and batch time.
SELECT stream_id, batch_time, count(*) AS lines FROM stream_lines GROUP BY ALL
