-- One row per customer and month of presence.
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
), b AS (
  SELECT entity_id, month, arg_max(balance, (loaded_at, balance)) AS balance FROM rows WHERE balance IS NOT NULL GROUP BY ALL
), e AS (
  SELECT entity_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'PAYMENT') AS payments, sum(amount) FILTER (WHERE event_type = 'PAYMENT') AS paid
  FROM (SELECT DISTINCT * FROM activity_log WHERE event_ts IS NOT NULL) GROUP BY ALL
)
SELECT runs.entity_id, runs.month, runs.state, before.state AS previous_state,
       CAST(row_number() OVER (PARTITION BY runs.entity_id, runs.state, run ORDER BY runs.month) AS INTEGER) AS months_in_state,
       b.balance, CAST(coalesce(events, 0) AS BIGINT) AS events, CAST(coalesce(payments, 0) AS BIGINT) AS payments, paid,
       region, primary_product
FROM runs LEFT JOIN ms before ON before.entity_id = runs.entity_id AND before.month + INTERVAL 1 MONTH = runs.month
LEFT JOIN b ON b.entity_id = runs.entity_id AND b.month = runs.month
LEFT JOIN e ON e.entity_id = runs.entity_id AND e.month = runs.month
LEFT JOIN entities c ON c.entity_id = runs.entity_id
