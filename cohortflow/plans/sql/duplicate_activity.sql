-- Rows, distinct events and repeats per arrival day.
SELECT CAST(ingested_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS events,
       CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS repeated_rows
FROM activity_log GROUP BY 1
