-- The published node table: flow nodes stamped with the refresh time.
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
  SELECT 0 AS stage_idx, s0 AS source_state, s1 AS target_state, cnt FROM c UNION ALL
  SELECT 1, s1, s2, cnt FROM c UNION ALL
  SELECT 2, s2, s3, cnt FROM c UNION ALL
  SELECT 3, s3, s4, cnt FROM c UNION ALL
  SELECT 4, s4, s5, cnt FROM c
), l AS (
  SELECT stage_idx, source_state, target_state, CAST(sum(cnt) AS BIGINT) AS value
  FROM pairs GROUP BY stage_idx, source_state, target_state
), nv AS (
  SELECT 0 AS stage_idx, source_state AS state, value FROM l WHERE stage_idx = 0
  UNION ALL SELECT stage_idx + 1, target_state, value FROM l
), n AS (
  SELECT stage_idx, state, CAST(sum(value) AS BIGINT) AS value FROM nv GROUP BY stage_idx, state
), cat AS (
  SELECT segment, min(priority) AS priority FROM segment_catalog GROUP BY segment
), nn AS (
  SELECT n.stage_idx, n.state, n.value, cat.priority,
         CAST(sum(n.value) OVER (PARTITION BY n.stage_idx) AS BIGINT) AS stage_total,
         CAST(row_number() OVER (ORDER BY n.stage_idx, cat.priority NULLS LAST, n.state NULLS LAST) - 1 AS INTEGER) AS node_id,
         CAST(row_number() OVER (PARTITION BY n.stage_idx ORDER BY cat.priority NULLS LAST, n.state NULLS LAST) AS INTEGER) AS rank
  FROM n LEFT JOIN cat ON n.state = cat.segment
), nodes AS (
  SELECT *,
         CASE WHEN stage_total = 0 THEN NULL ELSE
           ((value * 10000) // stage_total
            + CASE WHEN 2 * ((value * 10000) % stage_total) > stage_total
                     OR (2 * ((value * 10000) % stage_total) = stage_total AND ((value * 10000) // stage_total) % 2 = 1)
                   THEN 1 ELSE 0 END) / 100.0 END AS pct
  FROM nn
)
SELECT node_id, CAST(stage_idx AS INTEGER) AS stage_idx,
       ['JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV'][stage_idx + 1] AS stage,
       state, value, stage_total, pct, coalesce(state, '(none)') || CASE WHEN stage_idx < 5 AND pct IS NOT NULL
         THEN ' (' || CAST(pct AS VARCHAR) || '%, ' || format('{:,}', value // 1000) || 'K)' ELSE '' END AS label,
       TIMESTAMP '2024-12-06 08:00:00' AS refreshed_at
FROM nodes
