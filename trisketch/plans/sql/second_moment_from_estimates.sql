-- Sum of squared Count Sketch estimates over in_range squared.
-- common: stream_statistics
SELECT setting_id, f2_estimate_normalised FROM f2e
