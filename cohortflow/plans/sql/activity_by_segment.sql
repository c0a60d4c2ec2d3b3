-- Events and customers per month, month state and event type.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), ev AS (
  SELECT DISTINCT event_id, entity_id, event_ts, event_type FROM activity_log WHERE event_ts IS NOT NULL
)
SELECT CAST(date_trunc('month', ev.event_ts) AS DATE) AS month, ms.state, ev.event_type,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT ev.entity_id) AS BIGINT) AS customers
FROM ev LEFT JOIN ms ON ms.entity_id = ev.entity_id AND ms.month = CAST(date_trunc('month', ev.event_ts) AS DATE)
GROUP BY ALL
