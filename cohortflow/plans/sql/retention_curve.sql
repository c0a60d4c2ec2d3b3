-- January cohort retention per January state.
WITH r AS (
  SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value
), ms AS (
  SELECT s.entity_id, s.reporting_date AS month, max(coalesce(r.canon, s.segment)) AS state
  FROM segment_snapshots s LEFT JOIN r ON s.segment = r.raw_value
  WHERE s.segment IS NOT NULL AND year(s.reporting_date) = 2024 AND day(s.reporting_date) = 1
  GROUP BY s.entity_id, s.reporting_date
), j AS (SELECT entity_id, state AS start_state FROM ms WHERE month = DATE '2024-01-01'),
m AS (SELECT CAST(generate_series AS DATE) AS month FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)),
sz AS (SELECT start_state, count(*) AS cohort_size FROM j GROUP BY start_state),
ret AS (SELECT j.start_state, ms.month, count(*) AS retained FROM j JOIN ms USING (entity_id) GROUP BY ALL)
SELECT sz.start_state, m.month, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(ret.retained, 0) AS BIGINT) AS retained, coalesce(ret.retained, 0) / sz.cohort_size AS share
FROM sz CROSS JOIN m LEFT JOIN ret ON ret.start_state = sz.start_state AND ret.month = m.month
