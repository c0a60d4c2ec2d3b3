-- Runs of consecutive months in one state per customer.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), k AS (
  SELECT *, (year(month) * 12 + month(month)) - row_number() OVER (PARTITION BY entity_id, state ORDER BY month) AS grp
  FROM ms
)
SELECT entity_id, min(month) AS valid_from, CAST(max(month) + INTERVAL 1 MONTH AS DATE) AS valid_to, state,
       CAST(count(*) AS INTEGER) AS months
FROM k GROUP BY entity_id, state, grp
