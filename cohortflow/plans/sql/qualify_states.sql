-- Stage-qualified node keys of every exported row.
SELECT extract_id,
  'JUN_' || coalesce(seg_jun, '(none)') AS k0, 'JUL_' || coalesce(seg_jul, '(none)') AS k1,
  'AUG_' || coalesce(seg_aug, '(none)') AS k2, 'SEP_' || coalesce(seg_sep, '(none)') AS k3,
  'OCT_' || coalesce(seg_oct, '(none)') AS k4, 'NOV_' || coalesce(seg_nov, '(none)') AS k5
FROM path_extracts
