-- Share of the June cohort whose June segment holds through November.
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
)
SELECT s0 AS start_state, CAST(count(*) AS BIGINT) AS cohort,
       CAST(count(*) FILTER (WHERE s1 = s0 AND s2 = s0 AND s3 = s0 AND s4 = s0 AND s5 IS NOT NULL AND s5 = s0) AS BIGINT) AS stable,
       count(*) FILTER (WHERE s1 = s0 AND s2 = s0 AND s3 = s0 AND s4 = s0 AND s5 IS NOT NULL AND s5 = s0) / count(*) AS share
FROM c GROUP BY s0
