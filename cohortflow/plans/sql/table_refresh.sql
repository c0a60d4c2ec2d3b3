-- Every dated snapshot row.
SELECT * FROM segment_snapshots WHERE reporting_date IS NOT NULL
