-- Spread (max - min) of exported counts per cohort link.
WITH c AS (SELECT * FROM path_extracts WHERE population = 'cohort'), pairs AS (
  SELECT 0 AS stage_idx, seg_jun AS source_state, seg_jul AS target_state, cnt, balance_sum FROM c UNION ALL
  SELECT 1, seg_jul, seg_aug, cnt, balance_sum FROM c UNION ALL
  SELECT 2, seg_aug, seg_sep, cnt, balance_sum FROM c UNION ALL
  SELECT 3, seg_sep, seg_oct, cnt, balance_sum FROM c UNION ALL
  SELECT 4, seg_oct, seg_nov, cnt, balance_sum FROM c
)
SELECT CAST(stage_idx AS INTEGER) AS stage_idx, source_state, target_state, CAST(max(cnt) - min(cnt) AS BIGINT) AS value
FROM pairs GROUP BY ALL
