-- Item frequencies per stream and batch, no range filter.
-- common: stream_statistics
SELECT stream_id, batch_time, item, count(*) AS freq FROM items GROUP BY ALL
