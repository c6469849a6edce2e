-- Independent-colour median and partition estimate of every valid 'independent' setting.
-- common: triangle_runs
SELECT gs.setting_id, gs.graph_id, COALESCE(er.edges, 0)::BIGINT AS edges, gs.colors, gs.repetitions,
       COALESCE(imed.median, 0)::DOUBLE AS color_estimate, COALESCE(pest.estimate, 0)::BIGINT AS partition_estimate
FROM gs LEFT JOIN er USING (graph_id) LEFT JOIN imed USING (setting_id, graph_id) LEFT JOIN pest USING (setting_id)
WHERE gs.method = 'independent'
