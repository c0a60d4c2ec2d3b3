-- Month-over-month transitions of customers present in both months.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), t AS (
  SELECT a.month, a.state AS source_state, b.state AS target_state, count(*) AS n
  FROM ms a JOIN ms b ON a.entity_id = b.entity_id AND b.month = a.month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT month, source_state, target_state, CAST(n AS BIGINT) AS customers,
       n / sum(n) OVER (PARTITION BY month, source_state) AS rate
FROM t
