-- Invalid tokens of every stream line.
-- common: stream_statistics
SELECT seq, stream_id, batch_time, pos, token FROM it WHERE item IS NULL
