-- Share of each month's customers per state absent the next month.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
)
SELECT a.month, a.state, CAST(count(*) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE b.entity_id IS NULL) AS BIGINT) AS churned,
       count(*) FILTER (WHERE b.entity_id IS NULL) / count(*) AS churn_rate
FROM ms a LEFT JOIN ms b ON a.entity_id = b.entity_id AND b.month = a.month + INTERVAL 1 MONTH
WHERE a.month < DATE '2024-12-01'
GROUP BY a.month, a.state
