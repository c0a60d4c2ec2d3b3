-- Exits per customer trait next to those expected from month and state.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), cases AS (
  SELECT a.entity_id, a.month, a.state, b.entity_id IS NULL AS is_exit
  FROM ms a LEFT JOIN ms b ON a.entity_id = b.entity_id AND b.month = a.month + INTERVAL 1 MONTH
  WHERE a.month < DATE '2024-12-01'
), rated AS (
  SELECT entity_id, is_exit, avg(CAST(is_exit AS INTEGER)) OVER (PARTITION BY month, state) AS rate FROM cases
), traits AS (
  SELECT 'region' AS trait, entity_id, region AS value FROM entities
  UNION ALL SELECT 'home_branch', entity_id, home_branch FROM entities
  UNION ALL SELECT 'primary_product', entity_id, primary_product FROM entities
  UNION ALL SELECT 'risk_grade', entity_id, risk_grade FROM entities
  UNION ALL SELECT 'birth_year', entity_id, CAST(birth_year AS VARCHAR) FROM entities
)
SELECT n.trait, t.value, CAST(count(*) AS BIGINT) AS cases, CAST(count(*) FILTER (WHERE is_exit) AS BIGINT) AS exits,
       sum(rate) AS expected, CASE WHEN sum(rate) > 0 THEN count(*) FILTER (WHERE is_exit) / sum(rate) END AS ratio
FROM rated CROSS JOIN (SELECT DISTINCT trait FROM traits) n
LEFT JOIN traits t ON t.trait = n.trait AND t.entity_id = rated.entity_id
GROUP BY n.trait, t.value
