-- Customers per full twelve-month raw history of 2024.
WITH p AS (
  SELECT entity_id,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-01-01') AS s0,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-02-01') AS s1,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-03-01') AS s2,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-04-01') AS s3,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-05-01') AS s4,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-06-01') AS s5,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-07-01') AS s6,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-08-01') AS s7,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-09-01') AS s8,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-10-01') AS s9,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-11-01') AS s10,
    max(segment) FILTER (WHERE reporting_date = DATE '2024-12-01') AS s11
  FROM segment_snapshots GROUP BY entity_id
)
SELECT s0, s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11, CAST(count(*) AS BIGINT) AS weight
FROM p GROUP BY s0, s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11
