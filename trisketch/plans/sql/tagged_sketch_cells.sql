-- Signed and unsigned sketch cells of every valid setting, tagged by kind.
-- common: stream_statistics
SELECT setting_id, 'signed' AS kind, j, bucket, counter FROM cs
UNION ALL SELECT setting_id, 'unsigned', j, bucket, counter FROM cm
