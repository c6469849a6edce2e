-- Median over sketch rows of the sum of squared signed counters.
-- common: stream_statistics
SELECT r.setting_id, quantile_cont(COALESCE(q.v, 0)::DOUBLE, 0.5) AS f2_median
FROM rws r LEFT JOIN (SELECT setting_id, j, sum(counter::HUGEINT * counter) AS v FROM cs GROUP BY ALL) q USING (setting_id, j)
GROUP BY r.setting_id
