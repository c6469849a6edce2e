-- Bucket of every canonical edge: first 32 bits of md5('42:u:v'), mod 4.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
)
SELECT graph_id, u, v,
       (CAST('0x' || substr(md5('42:' || CAST(u AS VARCHAR) || ':' || CAST(v AS VARCHAR)), 1, 8) AS BIGINT) % 4)::INT AS bucket
FROM c
