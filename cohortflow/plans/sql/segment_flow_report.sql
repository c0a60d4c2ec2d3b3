-- Links with transition rates from the recoded June-cohort paths of the snapshots.
WITH p AS (
  SELECT entity_id,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-06-01') AS r0,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-07-01') AS r1,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-08-01') AS r2,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-09-01') AS r3,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-10-01') AS r4,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-11-01') AS r5
  FROM segment_snapshots GROUP BY entity_id
), c AS (
  SELECT coalesce(r0, CASE WHEN r1 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s0,
         coalesce(r1, CASE WHEN r2 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s1,
         coalesce(r2, CASE WHEN r3 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s2,
         coalesce(r3, CASE WHEN r4 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s3,
         coalesce(r4, CASE WHEN r5 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s4,
         r5 AS s5
  FROM p WHERE r0 IS NOT NULL
), r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), rc AS (
  SELECT coalesce(r0.canon, c.s0) AS s0, coalesce(r1.canon, c.s1) AS s1, coalesce(r2.canon, c.s2) AS s2,
         coalesce(r3.canon, c.s3) AS s3, coalesce(r4.canon, c.s4) AS s4, coalesce(r5.canon, c.s5) AS s5
  FROM c
  LEFT JOIN r r0 ON c.s0 = r0.raw_value LEFT JOIN r r1 ON c.s1 = r1.raw_value
  LEFT JOIN r r2 ON c.s2 = r2.raw_value LEFT JOIN r r3 ON c.s3 = r3.raw_value
  LEFT JOIN r r4 ON c.s4 = r4.raw_value LEFT JOIN r r5 ON c.s5 = r5.raw_value
), pairs AS (
  SELECT 0 AS stage_idx, s0 AS source_state, s1 AS target_state FROM rc UNION ALL
  SELECT 1, s1, s2 FROM rc UNION ALL SELECT 2, s2, s3 FROM rc UNION ALL
  SELECT 3, s3, s4 FROM rc UNION ALL SELECT 4, s4, s5 FROM rc
), l AS (
  SELECT stage_idx, source_state, target_state, count(*) AS value FROM pairs GROUP BY ALL
), t AS (SELECT *, sum(value) OVER (PARTITION BY stage_idx, source_state) AS st FROM l)
SELECT CAST(stage_idx AS INTEGER) AS stage_idx, source_state, target_state, CAST(value AS BIGINT) AS value,
       CASE WHEN st = 0 THEN NULL ELSE ((value * 100) // st
         + CASE WHEN 2 * ((value * 100) % st) > st OR (2 * ((value * 100) % st) = st AND ((value * 100) // st) % 2 = 1)
                THEN 1 ELSE 0 END) * 1.0 END AS link_pct
FROM t
