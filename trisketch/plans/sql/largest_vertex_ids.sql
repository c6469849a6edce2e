-- Largest end id per graph over complete rows.
SELECT graph_id, max(greatest(u, v)) AS max_id
FROM edges WHERE u IS NOT NULL AND v IS NOT NULL GROUP BY graph_id
