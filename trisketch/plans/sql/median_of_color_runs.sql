-- Median of the colour-run estimates of every valid 'color' setting.
-- common: triangle_runs
SELECT setting_id, graph_id, median FROM cmed
