-- Independent colour of every vertex: first 32 bits of md5('42:' || vertex), mod 4.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), vx AS (SELECT graph_id, u AS vertex FROM c UNION SELECT graph_id, v FROM c)
SELECT graph_id, vertex, (CAST('0x' || substr(md5('42:' || CAST(vertex AS VARCHAR)), 1, 8) AS BIGINT) % 4)::INT AS color
FROM vx
