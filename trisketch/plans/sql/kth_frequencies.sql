-- The top_k-th largest frequency per valid setting (the last one if fewer items).
-- common: stream_statistics
SELECT setting_id, kth FROM kth
