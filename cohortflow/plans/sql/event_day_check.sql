-- Stored text day against event time, counted by outcome.
SELECT outcome, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS events FROM (
  SELECT event_id,
         CASE WHEN event_day IS NULL OR event_ts IS NULL THEN 'missing'
              WHEN event_day = strftime(event_ts, '%Y%m%d') THEN 'compact'
              WHEN event_day = strftime(event_ts, '%Y-%m-%d') THEN 'iso'
              ELSE 'mismatch' END AS outcome
  FROM activity_log)
GROUP BY outcome
