-- Count-Min run report over whole streams.
-- common: stream_statistics
SELECT len.setting_id, len.lines, len.items, len.in_range, dist.distinct_items, f2.f2,
       COALESCE(q.v, 0)::DECIMAL(38,0) AS f2_cells, err.cm_error
FROM len JOIN dist USING (setting_id) JOIN f2 USING (setting_id)
LEFT JOIN (SELECT setting_id, sum(counter::HUGEINT * counter) AS v FROM cm GROUP BY ALL) q USING (setting_id)
LEFT JOIN err USING (setting_id)
