-- Activity rows left after removing compact text days of March 2024.
SELECT * FROM activity_log
WHERE event_day IS NULL OR NOT (event_day >= '20240301' AND event_day < '20240401')
