-- The first top_k items by frequency then item, with both sketch estimates.
-- common: stream_statistics
SELECT setting_id, rank::INT AS rank, item, freq, cs_estimate, cm_estimate FROM (
  SELECT f.setting_id, row_number() OVER (PARTITION BY f.setting_id ORDER BY f.freq DESC, f.item ASC) AS rank,
         f.item, f.freq, cse.estimate AS cs_estimate, cme.estimate AS cm_estimate, s.top_k
  FROM f JOIN s USING (setting_id) JOIN cse USING (setting_id, item) JOIN cme USING (setting_id, item)
) WHERE rank <= top_k
