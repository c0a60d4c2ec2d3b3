-- Events per month from the placeholder id or ids without a customer record.
WITH ev AS (SELECT DISTINCT event_id, entity_id, event_ts FROM activity_log),
e AS (SELECT DISTINCT entity_id FROM entities)
SELECT CAST(date_trunc('month', ev.event_ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE ev.entity_id = 9000000001) AS BIGINT) AS placeholder_events,
       CAST(count(*) FILTER (WHERE e.entity_id IS NULL AND ev.entity_id <> 9000000001) AS BIGINT) AS unknown_events,
       CAST(count(DISTINCT ev.entity_id) FILTER (WHERE e.entity_id IS NULL AND ev.entity_id <> 9000000001) AS BIGINT) AS unknown_customers
FROM ev LEFT JOIN e ON ev.entity_id = e.entity_id
GROUP BY 1
