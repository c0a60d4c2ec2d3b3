-- Last activity before the second month of each pair, by states of the pair.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), rows AS (
  SELECT s.entity_id, s.reporting_date AS month, coalesce(r.canon, s.segment) AS state, s.loaded_at, s.balance
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
), ms AS (
  SELECT entity_id, month, max(state) AS state FROM rows WHERE state IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT a.entity_id, a.state AS source_state, b.state AS target_state, b.month
  FROM ms a JOIN ms b ON a.entity_id = b.entity_id AND b.month = a.month + INTERVAL 1 MONTH
), last AS (
  SELECT s.entity_id, s.month, arg_max(struct_pack(t := e.event_type, d := s.month - CAST(e.event_ts AS DATE)), (e.event_ts, e.event_id)) AS e
  FROM steps s JOIN activity_log e ON e.entity_id = s.entity_id AND e.event_ts < s.month GROUP BY ALL
)
SELECT source_state, target_state, last.e.t AS event_type, CAST(count(*) AS BIGINT) AS steps, avg(last.e.d) AS mean_days
FROM steps LEFT JOIN last USING (entity_id, month) GROUP BY ALL
