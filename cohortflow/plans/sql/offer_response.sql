-- Offer clicks per month and state, with the loans credited to them.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), events AS (
  SELECT DISTINCT event_id, entity_id, event_ts, event_type, amount FROM activity_log WHERE event_ts IS NOT NULL
), clicks AS (
  SELECT * FROM events WHERE event_type = 'OFFER_CLICK'
), credited AS (
  SELECT arg_max(c.event_id, (c.event_ts, c.event_id)) AS click_id, any_value(d.amount) AS amount
  FROM events d JOIN clicks c ON c.entity_id = d.entity_id AND c.event_ts < d.event_ts
  WHERE d.event_type = 'DISBURSEMENT'
  GROUP BY d.event_id, d.event_ts HAVING d.event_ts - max(c.event_ts) <= INTERVAL 720 HOUR
), loans AS (
  SELECT click_id, count(*) AS loans, sum(amount) AS amount FROM credited GROUP BY click_id
)
SELECT CAST(date_trunc('month', c.event_ts) AS DATE) AS month, ms.state, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(l.click_id) AS BIGINT) AS answered, CAST(coalesce(sum(l.loans), 0) AS BIGINT) AS loans, sum(l.amount) AS amount
FROM clicks c LEFT JOIN loans l ON l.click_id = c.event_id
LEFT JOIN ms ON ms.entity_id = c.entity_id AND ms.month = date_trunc('month', c.event_ts)
GROUP BY ALL
