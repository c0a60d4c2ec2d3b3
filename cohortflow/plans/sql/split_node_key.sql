-- Node keys per exported row and stage, with the state after the last underscore.
WITH k AS (
  SELECT extract_id, 0 AS stage_idx, 'JUN_' || coalesce(seg_jun, '(none)') AS node_key FROM path_extracts UNION ALL
  SELECT extract_id, 1, 'JUL_' || coalesce(seg_jul, '(none)') FROM path_extracts UNION ALL
  SELECT extract_id, 2, 'AUG_' || coalesce(seg_aug, '(none)') FROM path_extracts UNION ALL
  SELECT extract_id, 3, 'SEP_' || coalesce(seg_sep, '(none)') FROM path_extracts UNION ALL
  SELECT extract_id, 4, 'OCT_' || coalesce(seg_oct, '(none)') FROM path_extracts UNION ALL
  SELECT extract_id, 5, 'NOV_' || coalesce(seg_nov, '(none)') FROM path_extracts
)
SELECT extract_id, stage_idx, node_key, string_split(node_key, '_')[-1] AS state FROM k
