-- Mean relative error of both sketches over the heavy hitters.
-- common: stream_statistics
SELECT setting_id, hitters, cs_error, cm_error FROM err
