-- Each canonical edge once per i in 0..3 with the sorted triple (h(u), h(v), i), hash row (1, 0), C = 4.
WITH c AS (
  SELECT DISTINCT graph_id, least(u, v) AS u, greatest(u, v) AS v
  FROM edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
), h AS (SELECT a, b FROM hash_params WHERE family_id = 1 AND j = 0)
SELECT graph_id, u, v, i::INT AS i,
       list_sort([((a * (((u % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT,
                  ((a * (((v % 8191) + 8191) % 8191) + b) % 8191 % 4)::INT, i::INT]) AS triple
FROM c, h, range(0, 4) t(i)
