-- The curated table: latest valid recoded row per customer and 2024 month start.
WITH r AS (SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value),
v AS (
  SELECT s.entity_id, s.reporting_date, coalesce(r.canon, s.segment) AS segment, s.product, s.branch_code,
         s.balance, s.loaded_at, s.source_file
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
    AND coalesce(r.canon, s.segment) IN (SELECT segment FROM segment_catalog WHERE NOT is_gap_label)
)
SELECT entity_id, reporting_date, segment, product, branch_code, balance, loaded_at, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, reporting_date
                               ORDER BY loaded_at DESC NULLS LAST, segment DESC NULLS LAST, product DESC NULLS LAST,
                                        branch_code DESC NULLS LAST, balance DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM v)
WHERE rn = 1
