-- Distinct customers for every combination of five dimensions given or totalled.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
)
SELECT CAST(grouping(month, state, region, primary_product, risk_grade) AS INTEGER) AS level,
       month, state, region, primary_product, risk_grade, CAST(count(DISTINCT ms.entity_id) AS BIGINT) AS customers
FROM ms LEFT JOIN entities e ON e.entity_id = ms.entity_id
GROUP BY CUBE (month, state, region, primary_product, risk_grade)
