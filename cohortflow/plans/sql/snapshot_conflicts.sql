-- Customer-dates with at least two distinct non-NULL segments.
SELECT entity_id, reporting_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT segment) AS BIGINT) AS segments, max(segment) AS kept
FROM segment_snapshots GROUP BY entity_id, reporting_date HAVING count(DISTINCT segment) >= 2
