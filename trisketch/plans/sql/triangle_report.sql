-- One row per valid graph setting: graph, edge rows, parameters, method and triangle figure.
-- common: triangle_runs
SELECT gs.setting_id, gs.graph_id, g.name, COALESCE(er.edges, 0)::BIGINT AS edges, gs.colors, gs.repetitions,
       gs.method, COALESCE(fig.triangles, 0)::DOUBLE AS triangles
FROM gs LEFT JOIN graphs g USING (graph_id) LEFT JOIN er USING (graph_id) LEFT JOIN fig USING (setting_id)
