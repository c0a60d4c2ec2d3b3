-- Each reporting date as yyyyMMdd text.
SELECT DISTINCT reporting_date, strftime(reporting_date, '%Y%m%d') AS compact FROM segment_snapshots
