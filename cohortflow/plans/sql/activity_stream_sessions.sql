-- Sessions per customer: a gap of 30 minutes or more starts a new one.
WITH ev AS (SELECT DISTINCT event_id, entity_id, event_ts FROM activity_log WHERE event_ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY entity_id ORDER BY event_ts) IS NULL
                   OR event_ts - lag(event_ts) OVER (PARTITION BY entity_id ORDER BY event_ts) >= INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM ev
), s AS (SELECT *, sum(new_session) OVER (PARTITION BY entity_id ORDER BY event_ts, event_id) AS sid FROM g)
SELECT entity_id, min(event_ts) AS session_start, max(event_ts) AS last_event, CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY entity_id, sid
