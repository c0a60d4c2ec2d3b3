-- Payments and amount per customer and month, each event once.
WITH ev AS (SELECT DISTINCT event_id, entity_id, event_ts, amount FROM activity_log
            WHERE event_ts IS NOT NULL AND event_type = 'PAYMENT')
SELECT entity_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS payments,
       sum(amount) AS amount
FROM ev GROUP BY 1, 2
