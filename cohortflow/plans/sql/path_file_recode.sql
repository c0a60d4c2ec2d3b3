-- Exported paths with the long active label shortened in every text column.
SELECT extract_id, export_date,
  CASE WHEN population = '1-Active Customer' THEN '1-Active' ELSE population END AS population,
  CASE WHEN region = '1-Active Customer' THEN '1-Active' ELSE region END AS region,
  CASE WHEN seg_jun = '1-Active Customer' THEN '1-Active' ELSE seg_jun END AS seg_jun,
  CASE WHEN seg_jul = '1-Active Customer' THEN '1-Active' ELSE seg_jul END AS seg_jul,
  CASE WHEN seg_aug = '1-Active Customer' THEN '1-Active' ELSE seg_aug END AS seg_aug,
  CASE WHEN seg_sep = '1-Active Customer' THEN '1-Active' ELSE seg_sep END AS seg_sep,
  CASE WHEN seg_oct = '1-Active Customer' THEN '1-Active' ELSE seg_oct END AS seg_oct,
  CASE WHEN seg_nov = '1-Active Customer' THEN '1-Active' ELSE seg_nov END AS seg_nov,
  cnt, balance_sum
FROM path_extracts
