-- Every distinct state over the six stage columns of all exports.
SELECT DISTINCT state FROM (
  SELECT seg_jun AS state FROM path_extracts UNION ALL SELECT seg_jul FROM path_extracts UNION ALL
  SELECT seg_aug FROM path_extracts UNION ALL SELECT seg_sep FROM path_extracts UNION ALL
  SELECT seg_oct FROM path_extracts UNION ALL SELECT seg_nov FROM path_extracts)
