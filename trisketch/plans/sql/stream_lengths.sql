-- Lines, valid items and in-range items per valid stream setting.
-- common: stream_statistics
SELECT setting_id, lines, items, in_range FROM len
