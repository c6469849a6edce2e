-- Total frequency and first and last batch of every item of every stream, no range filter.
-- common: stream_statistics
SELECT stream_id, item, count(*) AS freq, min(batch_time) AS first_batch, max(batch_time) AS last_batch FROM items GROUP BY ALL
