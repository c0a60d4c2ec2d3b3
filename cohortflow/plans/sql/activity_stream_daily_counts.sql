-- Events, customers and amount per event day and type, each event once.
WITH ev AS (SELECT DISTINCT event_id, entity_id, event_ts, event_type, amount FROM activity_log WHERE event_ts IS NOT NULL)
SELECT CAST(event_ts AS DATE) AS day, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT entity_id) AS BIGINT) AS customers, sum(amount) AS amount_total
FROM ev GROUP BY 1, 2
