-- Exported and recomputed customers per population, region and recoded path.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), wide AS (
  SELECT entity_id, max(segment) FILTER (WHERE reporting_date = DATE '2024-06-01') AS r0,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-07-01') AS r1,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-08-01') AS r2,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-09-01') AS r3,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-10-01') AS r4,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-11-01') AS r5
  FROM segment_snapshots GROUP BY entity_id
), p AS (
  SELECT wide.*, region FROM wide LEFT JOIN entities USING (entity_id)
), customers AS (
  SELECT 'cohort' AS population, region, coalesce(r0, CASE WHEN r1 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s0,
         coalesce(r1, CASE WHEN r2 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s1,
         coalesce(r2, CASE WHEN r3 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s2,
         coalesce(r3, CASE WHEN r4 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s3,
         coalesce(r4, CASE WHEN r5 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s4,
         r5 AS s5
  FROM p WHERE r0 IS NOT NULL
  UNION ALL
  SELECT 'all' AS population, region, coalesce(r0, CASE WHEN r1 IS NOT NULL THEN 'New Signed in Jul' ELSE 'Signed in the Future' END) AS s0,
         coalesce(r1, CASE WHEN r2 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s1,
         coalesce(r2, CASE WHEN r3 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s2,
         coalesce(r3, CASE WHEN r4 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s3,
         coalesce(r4, CASE WHEN r5 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s4,
         r5 AS s5
  FROM p
), both_sides AS (
  SELECT *, 0 AS exported, 1 AS recomputed FROM customers
  UNION ALL
  SELECT population, region, seg_jun, seg_jul, seg_aug, seg_sep, seg_oct, seg_nov, cnt, 0 FROM path_extracts
), recoded AS (
  SELECT population, region, coalesce((SELECT canon FROM r WHERE raw_value = s0), s0) AS s0, coalesce((SELECT canon FROM r WHERE raw_value = s1), s1) AS s1, coalesce((SELECT canon FROM r WHERE raw_value = s2), s2) AS s2, coalesce((SELECT canon FROM r WHERE raw_value = s3), s3) AS s3, coalesce((SELECT canon FROM r WHERE raw_value = s4), s4) AS s4, coalesce((SELECT canon FROM r WHERE raw_value = s5), s5) AS s5, exported, recomputed FROM both_sides
)
SELECT *, exported - recomputed AS difference FROM (
  SELECT population, region, s0, s1, s2, s3, s4, s5, CAST(sum(exported) AS BIGINT) AS exported,
         CAST(sum(recomputed) AS BIGINT) AS recomputed
  FROM recoded GROUP BY ALL)
