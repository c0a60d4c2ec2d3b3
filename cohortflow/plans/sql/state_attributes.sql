-- One color per state of the cohort graph.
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
), st AS (
  SELECT DISTINCT s AS state FROM (
    SELECT s0 AS s FROM c UNION ALL SELECT s1 FROM c UNION ALL SELECT s2 FROM c UNION ALL
    SELECT s3 FROM c UNION ALL SELECT s4 FROM c UNION ALL SELECT s5 FROM c)
), cat AS (
  SELECT segment, min(priority) AS priority, max(color) AS color FROM segment_catalog GROUP BY segment
), ranked AS (
  SELECT st.state, cat.color,
         CAST(row_number() OVER (ORDER BY cat.priority NULLS LAST, st.state NULLS LAST) - 1 AS INTEGER) AS slot
  FROM st LEFT JOIN cat ON st.state = cat.segment
)
SELECT state, slot,
       coalesce(color, ['#3A6EA5', '#E07A1F', '#4C9A2A', '#B23A48', '#7D5BA6', '#8A6E4B', '#D66BA0', '#6B6B6B'][slot % 8 + 1]) AS color
FROM ranked
