-- The six stage columns stacked with their stage index.
SELECT extract_id, 0 AS stage_idx, seg_jun AS state, cnt FROM path_extracts UNION ALL
SELECT extract_id, 1, seg_jul, cnt FROM path_extracts UNION ALL
SELECT extract_id, 2, seg_aug, cnt FROM path_extracts UNION ALL
SELECT extract_id, 3, seg_sep, cnt FROM path_extracts UNION ALL
SELECT extract_id, 4, seg_oct, cnt FROM path_extracts UNION ALL
SELECT extract_id, 5, seg_nov, cnt FROM path_extracts
