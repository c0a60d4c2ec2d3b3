-- Every snapshot row with its segment renamed by the active rules.
WITH r AS (SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value)
SELECT s.entity_id, s.reporting_date, coalesce(r.canon, s.segment) AS segment, s.product, s.branch_code,
       s.balance, s.loaded_at, s.source_file
FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
