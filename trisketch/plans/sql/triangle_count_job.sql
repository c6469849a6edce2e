-- Exact or colour-median counts of uploaded text graphs, over their valid distinct lines.
-- common: triangle_runs
SELECT gs.setting_id, gs.graph_id, g.name, COALESCE(n.edges, 0)::BIGINT AS edges, gs.colors, gs.repetitions,
       gs.method, COALESCE(fig.triangles, 0)::DOUBLE AS triangles
FROM gs JOIN graphs g USING (graph_id)
LEFT JOIN (SELECT graph_id, count(*) AS edges FROM vl GROUP BY ALL) n USING (graph_id)
LEFT JOIN fig USING (setting_id)
WHERE g.form = 'text' AND gs.method IN ('color', 'exact')
