-- Customers by September and October state over the cohort exports.
SELECT seg_sep AS source_state, seg_oct AS target_state, CAST(sum(cnt) AS BIGINT) AS value
FROM path_extracts WHERE population = 'cohort' GROUP BY seg_sep, seg_oct
