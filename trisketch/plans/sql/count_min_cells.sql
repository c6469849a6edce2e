-- Count-Min cells per valid setting.
-- common: stream_statistics
SELECT setting_id, j, bucket, counter FROM cm
