-- Recoded cohort links and rates per region.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon
  FROM recode_rules WHERE active GROUP BY raw_value
), c AS (
  SELECT e.extract_id, e.region, e.cnt, e.balance_sum,
         coalesce(r0.canon, e.seg_jun) AS s0, coalesce(r1.canon, e.seg_jul) AS s1,
         coalesce(r2.canon, e.seg_aug) AS s2, coalesce(r3.canon, e.seg_sep) AS s3,
         coalesce(r4.canon, e.seg_oct) AS s4, coalesce(r5.canon, e.seg_nov) AS s5
  FROM path_extracts e
  LEFT JOIN r r0 ON e.seg_jun = r0.raw_value LEFT JOIN r r1 ON e.seg_jul = r1.raw_value
  LEFT JOIN r r2 ON e.seg_aug = r2.raw_value LEFT JOIN r r3 ON e.seg_sep = r3.raw_value
  LEFT JOIN r r4 ON e.seg_oct = r4.raw_value LEFT JOIN r r5 ON e.seg_nov = r5.raw_value
  WHERE e.population = 'cohort'
), pairs AS (
  SELECT region, 0 AS stage_idx, s0 AS source_state, s1 AS target_state, cnt FROM c UNION ALL
  SELECT region, 1, s1, s2, cnt FROM c UNION ALL
  SELECT region, 2, s2, s3, cnt FROM c UNION ALL
  SELECT region, 3, s3, s4, cnt FROM c UNION ALL
  SELECT region, 4, s4, s5, cnt FROM c
), l AS (
  SELECT region, stage_idx, source_state, target_state, CAST(sum(cnt) AS BIGINT) AS value FROM pairs GROUP BY ALL
), t AS (
  SELECT *, sum(value) OVER (PARTITION BY region, stage_idx, source_state) AS st FROM l
)
SELECT region, CAST(stage_idx AS INTEGER) AS stage_idx, source_state, target_state, value,
       CASE WHEN st = 0 THEN NULL ELSE ((value * 100) // st
         + CASE WHEN 2 * ((value * 100) % st) > st OR (2 * ((value * 100) % st) = st AND ((value * 100) // st) % 2 = 1)
                THEN 1 ELSE 0 END) * 1.0 END AS link_pct
FROM t
