-- Customers who were absent for some months and came back, by state before and after.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), steps AS (
  SELECT entity_id, lag(state) OVER w AS left_state, date_diff('month', lag(month) OVER w, month) - 1 AS months_away,
    state AS return_state
  FROM ms WINDOW w AS (PARTITION BY entity_id ORDER BY month)
)
SELECT left_state, CAST(months_away AS INTEGER) AS months_away, return_state,
  CAST(count(*) AS BIGINT) AS returns, CAST(count(DISTINCT entity_id) AS BIGINT) AS customers
FROM steps WHERE months_away > 0 GROUP BY ALL
