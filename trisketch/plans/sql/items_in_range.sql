-- In-range item occurrences of every valid stream setting.
-- common: stream_statistics
SELECT setting_id, seq, batch_time, pos, item FROM inr
