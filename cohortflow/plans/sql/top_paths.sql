-- The ten heaviest recoded cohort paths.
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
), w AS (
  SELECT s0, s1, s2, s3, s4, s5, CAST(sum(cnt) AS BIGINT) AS weight FROM c GROUP BY s0, s1, s2, s3, s4, s5
), r2 AS (
  SELECT *, row_number() OVER (ORDER BY weight DESC, s0 NULLS LAST, s1 NULLS LAST, s2 NULLS LAST,
                                        s3 NULLS LAST, s4 NULLS LAST, s5 NULLS LAST) AS rk
  FROM w
)
SELECT CAST(rk AS INTEGER) AS rank, s0, s1, s2, s3, s4, s5, weight FROM r2 WHERE rk <= 10
