-- Each reporting date and the day before.
SELECT DISTINCT reporting_date, CAST(reporting_date - INTERVAL 1 DAY AS DATE) AS shifted FROM segment_snapshots
