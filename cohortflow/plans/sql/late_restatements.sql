-- Late loads per 2024 month start.
SELECT reporting_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE loaded_at >= reporting_date + INTERVAL 15 DAY) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT entity_id) FILTER (WHERE loaded_at >= reporting_date + INTERVAL 15 DAY) AS BIGINT) AS late_entities,
       count(*) FILTER (WHERE loaded_at >= reporting_date + INTERVAL 15 DAY) / count(*) AS late_share
FROM segment_snapshots
WHERE year(reporting_date) = 2024 AND day(reporting_date) = 1
GROUP BY reporting_date
