-- Valid tokens of every stream line.
-- common: stream_statistics
SELECT seq, stream_id, batch_time, pos, item FROM items
