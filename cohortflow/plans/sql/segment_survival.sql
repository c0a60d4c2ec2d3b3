-- Kaplan-Meier estimate over runs that begin after January.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), rows AS (
  SELECT s.entity_id, s.reporting_date AS month, coalesce(r.canon, s.segment) AS state, s.loaded_at, s.balance
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
), ms AS (
  SELECT entity_id, month, max(state) AS state FROM rows WHERE state IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, month - INTERVAL 1 MONTH * row_number() OVER (PARTITION BY entity_id, state ORDER BY month) AS run FROM ms
), runs AS (
  SELECT state, count(*) AS months, max(month) = DATE '2024-12-01' AS open FROM numbered GROUP BY entity_id, state, run
  HAVING min(month) > DATE '2024-01-01'
), lengths AS (
  SELECT s.state, n.months, (SELECT count(*) FROM runs WHERE state = s.state AND months = n.months AND NOT open) AS ended,
         (SELECT count(*) FROM runs WHERE state = s.state AND (months > n.months OR months = n.months AND NOT open)) AS at_risk
  FROM (SELECT DISTINCT state FROM runs) s, range(1, 12) n(months)
)
SELECT state, CAST(months AS INTEGER) AS months, CAST(at_risk AS BIGINT) AS at_risk, CAST(ended AS BIGINT) AS ended,
       product(1 - ended / at_risk) OVER (PARTITION BY state ORDER BY months) AS survival
FROM lengths WHERE at_risk > 0
