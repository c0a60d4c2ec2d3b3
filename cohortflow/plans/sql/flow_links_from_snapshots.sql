-- Cohort flow links from the snapshots: recoded cohort paths, shares, rates, ids; hidden links removed.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon
  FROM recode_rules WHERE active GROUP BY raw_value
), p AS (
  SELECT entity_id,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-06-01') AS q0,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-07-01') AS q1,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-08-01') AS q2,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-09-01') AS q3,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-10-01') AS q4,
         max(segment) FILTER (WHERE reporting_date = DATE '2024-11-01') AS q5
  FROM segment_snapshots GROUP BY entity_id
), lab AS (
  SELECT coalesce(q0, CASE WHEN q1 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS t0,
         coalesce(q1, CASE WHEN q2 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS t1,
         coalesce(q2, CASE WHEN q3 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS t2,
         coalesce(q3, CASE WHEN q4 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS t3,
         coalesce(q4, CASE WHEN q5 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS t4,
         q5 AS t5
  FROM p WHERE q0 IS NOT NULL
), c AS (
  SELECT coalesce(r0.canon, l.t0) AS s0, coalesce(r1.canon, l.t1) AS s1, coalesce(r2.canon, l.t2) AS s2,
         coalesce(r3.canon, l.t3) AS s3, coalesce(r4.canon, l.t4) AS s4, coalesce(r5.canon, l.t5) AS s5,
         1 AS cnt
  FROM lab l
  LEFT JOIN r r0 ON l.t0 = r0.raw_value LEFT JOIN r r1 ON l.t1 = r1.raw_value
  LEFT JOIN r r2 ON l.t2 = r2.raw_value LEFT JOIN r r3 ON l.t3 = r3.raw_value
  LEFT JOIN r r4 ON l.t4 = r4.raw_value LEFT JOIN r r5 ON l.t5 = r5.raw_value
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
), t AS (
  SELECT l.*,
         CAST(sum(value) OVER (PARTITION BY stage_idx, source_state) AS BIGINT) AS source_total,
         CAST(sum(value) OVER (PARTITION BY stage_idx, target_state) AS BIGINT) AS target_total,
         CAST(sum(value) OVER (PARTITION BY stage_idx) AS BIGINT) AS pair_total
  FROM l
), shares AS (
  SELECT t.*,
    CASE WHEN pair_total = 0 THEN NULL ELSE ((source_total * 10000) // pair_total
      + CASE WHEN 2 * ((source_total * 10000) % pair_total) > pair_total
               OR (2 * ((source_total * 10000) % pair_total) = pair_total AND ((source_total * 10000) // pair_total) % 2 = 1)
             THEN 1 ELSE 0 END) / 100.0 END AS source_pct,
    CASE WHEN pair_total = 0 THEN NULL ELSE ((target_total * 10000) // pair_total
      + CASE WHEN 2 * ((target_total * 10000) % pair_total) > pair_total
               OR (2 * ((target_total * 10000) % pair_total) = pair_total AND ((target_total * 10000) // pair_total) % 2 = 1)
             THEN 1 ELSE 0 END) / 100.0 END AS target_pct,
    CASE WHEN source_total = 0 THEN NULL ELSE ((value * 100) // source_total
      + CASE WHEN 2 * ((value * 100) % source_total) > source_total
               OR (2 * ((value * 100) % source_total) = source_total AND ((value * 100) // source_total) % 2 = 1)
             THEN 1 ELSE 0 END) * 1.0 END AS link_pct
  FROM t
), linked AS (
  SELECT s.*, ns.node_id AS source_id, nt.node_id AS target_id
  FROM shares s
  LEFT JOIN nodes ns ON ns.stage_idx = s.stage_idx AND ns.state IS NOT DISTINCT FROM s.source_state
  LEFT JOIN nodes nt ON nt.stage_idx = s.stage_idx + 1 AND nt.state IS NOT DISTINCT FROM s.target_state
), visible AS (
  SELECT * FROM linked k
  WHERE NOT EXISTS (SELECT 1 FROM hidden_links h
                    WHERE h.stage_idx = k.stage_idx AND h.source_state IS NOT DISTINCT FROM k.source_state
                      AND h.target_state IS NOT DISTINCT FROM k.target_state)
)
SELECT CAST(stage_idx AS INTEGER) AS stage_idx, source_state, target_state, value, source_total, target_total,
       pair_total, source_pct, target_pct, link_pct, source_id, target_id
FROM visible
