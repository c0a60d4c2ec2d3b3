-- Activity rows with an event time outside March 2024.
SELECT * FROM activity_log
WHERE event_ts < TIMESTAMP '2024-03-01 00:00:00' OR event_ts >= TIMESTAMP '2024-04-01 00:00:00'
