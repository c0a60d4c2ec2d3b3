-- Segment labels outside the catalog and active rules, with a suggestion.
WITH r AS (SELECT raw_value, arg_min(canonical_value, rule_id) AS canon FROM recode_rules WHERE active GROUP BY raw_value),
known AS (SELECT segment AS k FROM segment_catalog UNION SELECT raw_value FROM r),
targets AS (
  SELECT norm, min(sugg) AS suggestion FROM (
    SELECT replace(lower(regexp_replace(segment, '^\s+|\s+$', '', 'g')), '–', '-') AS norm, segment AS sugg FROM segment_catalog
    UNION ALL
    SELECT replace(lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')), '–', '-'), canon FROM r)
  GROUP BY norm
),
labels AS (
  SELECT segment AS label, count(*) AS rows, count(DISTINCT entity_id) AS entities
  FROM segment_snapshots WHERE segment IS NOT NULL GROUP BY segment
)
SELECT l.label, CAST(l.rows AS BIGINT) AS rows, CAST(l.entities AS BIGINT) AS entities, t.suggestion
FROM labels l LEFT JOIN targets t ON replace(lower(regexp_replace(l.label, '^\s+|\s+$', '', 'g')), '–', '-') = t.norm
WHERE l.label NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
