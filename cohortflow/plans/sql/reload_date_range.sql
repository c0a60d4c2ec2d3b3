-- Snapshots with August 2024 replaced by its distinct rows.
SELECT * FROM segment_snapshots
WHERE reporting_date IS NULL OR reporting_date < DATE '2024-08-01' OR reporting_date >= DATE '2024-09-01'
UNION ALL
SELECT DISTINCT * FROM segment_snapshots
WHERE reporting_date >= DATE '2024-08-01' AND reporting_date < DATE '2024-09-01'
