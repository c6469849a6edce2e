-- Distinct in-range items per valid setting.
-- common: stream_statistics
SELECT setting_id, distinct_items FROM dist
