-- Customers gone before December, with the length of their last unbroken run in one state.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), rows AS (
  SELECT s.entity_id, s.reporting_date AS month, coalesce(r.canon, s.segment) AS state, s.loaded_at, s.balance
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
), ms AS (
  SELECT entity_id, month, max(state) AS state FROM rows WHERE state IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, month - INTERVAL 1 MONTH * row_number() OVER (PARTITION BY entity_id, state ORDER BY month) AS run FROM ms
), last AS (
  SELECT entity_id, max(month) AS last_month, arg_max(state, month) AS state, arg_max(run, month) AS run FROM runs GROUP BY entity_id
)
SELECT entity_id, last_month, state,
       CAST((SELECT count(*) FROM runs WHERE runs.entity_id = last.entity_id AND runs.state = last.state AND runs.run = last.run) AS INTEGER)
         AS months_held
FROM last WHERE last_month < DATE '2024-12-01'
