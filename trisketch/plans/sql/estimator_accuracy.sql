-- Colour-median estimate against the exact count for every valid 'color' setting.
-- common: triangle_runs
SELECT gs.setting_id, gs.graph_id, gs.colors, gs.repetitions, COALESCE(cmed.median, 0)::DOUBLE AS estimate,
       COALESCE(tc.n, 0)::BIGINT AS exact,
       CASE WHEN COALESCE(tc.n, 0) > 0 THEN abs(COALESCE(cmed.median, 0) - tc.n) / tc.n END AS rel_error
FROM gs LEFT JOIN cmed USING (setting_id, graph_id) LEFT JOIN tc USING (graph_id) WHERE gs.method = 'color'
