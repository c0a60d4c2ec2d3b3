-- Customers and month balances along each month-over-month transition.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), b AS (
  SELECT entity_id, reporting_date AS month, arg_max(balance, (loaded_at, balance)) AS balance
  FROM segment_snapshots
  WHERE balance IS NOT NULL AND year(reporting_date) = 2024 AND day(reporting_date) = 1
  GROUP BY ALL
)
SELECT a.month, a.state AS source_state, n.state AS target_state, CAST(count(*) AS BIGINT) AS customers,
       sum(ba.balance) AS balance_from, sum(bn.balance) AS balance_to
FROM ms a JOIN ms n ON a.entity_id = n.entity_id AND n.month = a.month + INTERVAL 1 MONTH
LEFT JOIN b ba ON ba.entity_id = a.entity_id AND ba.month = a.month
LEFT JOIN b bn ON bn.entity_id = n.entity_id AND bn.month = n.month
GROUP BY a.month, a.state, n.state
