-- First and last known exported balance per cohort link, by export date and extract.
WITH c AS (SELECT * FROM path_extracts WHERE population = 'cohort'), pairs AS (
  SELECT 0 AS stage_idx, seg_jun AS source_state, seg_jul AS target_state, export_date, extract_id, balance_sum FROM c UNION ALL
  SELECT 1, seg_jul, seg_aug, export_date, extract_id, balance_sum FROM c UNION ALL
  SELECT 2, seg_aug, seg_sep, export_date, extract_id, balance_sum FROM c UNION ALL
  SELECT 3, seg_sep, seg_oct, export_date, extract_id, balance_sum FROM c UNION ALL
  SELECT 4, seg_oct, seg_nov, export_date, extract_id, balance_sum FROM c
)
SELECT CAST(stage_idx AS INTEGER) AS stage_idx, source_state, target_state,
  first(balance_sum ORDER BY export_date, extract_id) FILTER (WHERE balance_sum IS NOT NULL) AS first_value,
  last(balance_sum ORDER BY export_date, extract_id) FILTER (WHERE balance_sum IS NOT NULL) AS last_value
FROM pairs GROUP BY ALL
