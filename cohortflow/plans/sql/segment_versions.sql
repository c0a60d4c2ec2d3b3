-- The greatest state loaded so far, after each load that changed it.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), rows AS (
  SELECT s.entity_id, s.reporting_date AS month, coalesce(r.canon, s.segment) AS state, s.loaded_at, s.balance
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
), ms AS (
  SELECT entity_id, month, max(state) AS state FROM rows WHERE state IS NOT NULL GROUP BY ALL
), moments AS (
  SELECT DISTINCT entity_id, month, loaded_at FROM rows WHERE state IS NOT NULL
), known AS (
  SELECT m.entity_id, m.month, m.loaded_at, max(r.state) AS state FROM moments m
  JOIN rows r ON r.entity_id = m.entity_id AND r.month = m.month AND r.loaded_at <= m.loaded_at GROUP BY ALL
), versions AS (
  SELECT entity_id, month, state, min(loaded_at) AS known_from FROM known GROUP BY ALL
)
SELECT entity_id, month, known_from, lead(known_from) OVER (PARTITION BY entity_id, month ORDER BY known_from) AS known_to, state
FROM versions
