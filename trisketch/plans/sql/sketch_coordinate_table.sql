-- Bucket and sign of every distinct in-range item in every sketch row.
-- common: stream_statistics
SELECT setting_id, item, j, bucket, sign FROM co
