-- The latest-loaded row per customer and reporting date.
SELECT entity_id, reporting_date, segment, product, branch_code, balance, loaded_at, source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, reporting_date
                               ORDER BY loaded_at DESC NULLS LAST, segment DESC NULLS LAST, product DESC NULLS LAST,
                                        branch_code DESC NULLS LAST, balance DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM segment_snapshots)
WHERE rn = 1
