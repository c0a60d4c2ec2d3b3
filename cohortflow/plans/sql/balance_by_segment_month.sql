-- Balance per month and state, one latest balance per customer-month.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), b AS (
  SELECT entity_id, reporting_date AS month,
         arg_max(balance, (loaded_at, balance)) AS balance
  FROM segment_snapshots
  WHERE balance IS NOT NULL AND year(reporting_date) = 2024 AND day(reporting_date) = 1
  GROUP BY ALL
)
SELECT ms.month, ms.state, CAST(count(*) AS BIGINT) AS customers, CAST(count(b.balance) AS BIGINT) AS with_balance,
       sum(b.balance) AS total_balance, sum(b.balance) / nullif(count(b.balance), 0) AS mean_balance
FROM ms LEFT JOIN b USING (entity_id, month) GROUP BY ms.month, ms.state
