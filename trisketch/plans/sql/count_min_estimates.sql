-- Count-Min estimate of every distinct in-range item.
-- common: stream_statistics
SELECT setting_id, item, estimate FROM cme
