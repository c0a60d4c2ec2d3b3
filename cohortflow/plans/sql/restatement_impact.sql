-- State from rows loaded within 15 days against the state from all rows.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), rows AS (
  SELECT s.entity_id, s.reporting_date AS month, coalesce(r.canon, s.segment) AS state, s.loaded_at, s.balance
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
), ms AS (
  SELECT entity_id, month, max(state) AS state FROM rows WHERE state IS NOT NULL GROUP BY ALL
), early AS (
  SELECT entity_id, month, max(state) AS first_state FROM rows WHERE loaded_at < month + INTERVAL 15 DAY GROUP BY ALL
)
SELECT month, first_state, state AS final_state, CAST(count(*) AS BIGINT) AS customers
FROM ms LEFT JOIN early USING (entity_id, month) GROUP BY ALL
