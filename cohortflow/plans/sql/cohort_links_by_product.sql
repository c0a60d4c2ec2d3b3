-- June-cohort links per primary product, counting customers.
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
  SELECT entity_id, coalesce(r0, CASE WHEN r1 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s0,
         coalesce(r1, CASE WHEN r2 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s1,
         coalesce(r2, CASE WHEN r3 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s2,
         coalesce(r3, CASE WHEN r4 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s3,
         coalesce(r4, CASE WHEN r5 IS NOT NULL THEN 'New Signed next month' ELSE 'Signed in the Future' END) AS s4,
         r5 AS s5
  FROM p WHERE r0 IS NOT NULL
), cp AS (
  SELECT c.*, e.primary_product AS product FROM c LEFT JOIN entities e USING (entity_id)
), pairs AS (
  SELECT product, 0 AS stage_idx, s0 AS source_state, s1 AS target_state FROM cp UNION ALL
  SELECT product, 1, s1, s2 FROM cp UNION ALL
  SELECT product, 2, s2, s3 FROM cp UNION ALL
  SELECT product, 3, s3, s4 FROM cp UNION ALL
  SELECT product, 4, s4, s5 FROM cp
)
SELECT product, CAST(stage_idx AS INTEGER) AS stage_idx, source_state, target_state,
       CAST(count(*) AS BIGINT) AS customers
FROM pairs GROUP BY ALL
