-- Exact frequency of every distinct in-range item per valid setting.
-- common: stream_statistics
SELECT setting_id, item, freq FROM f
