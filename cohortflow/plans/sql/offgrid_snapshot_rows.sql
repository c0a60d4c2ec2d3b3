-- Rows not dated on a 2024 month start, per file and date.
SELECT source_file, reporting_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT entity_id) AS BIGINT) AS entities
FROM segment_snapshots
WHERE NOT (year(reporting_date) = 2024 AND day(reporting_date) = 1)
GROUP BY source_file, reporting_date
