-- Sum of squared Count-Min counters over all rows.
-- common: stream_statistics
SELECT s.setting_id, COALESCE(q.v, 0)::DECIMAL(38,0) AS f2_cells FROM s LEFT JOIN (SELECT setting_id, sum(counter::HUGEINT * counter) AS v FROM cm GROUP BY ALL) q USING (setting_id)
