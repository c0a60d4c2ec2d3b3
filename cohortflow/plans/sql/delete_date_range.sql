-- Snapshot rows left after removing March to May 2024.
SELECT * FROM segment_snapshots
WHERE reporting_date IS NULL OR reporting_date < DATE '2024-03-01' OR reporting_date >= DATE '2024-06-01'
