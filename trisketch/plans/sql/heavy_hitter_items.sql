-- Items whose frequency reaches the k-th largest.
-- common: stream_statistics
SELECT setting_id, item, freq FROM hh
