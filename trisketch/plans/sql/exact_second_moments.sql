-- Exact F2, raw and normalised by in_range squared.
-- common: stream_statistics
SELECT setting_id, f2, f2_normalised FROM f2
