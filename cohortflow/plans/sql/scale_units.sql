-- Exported counts in thousands for labels.
SELECT extract_id, cnt, format('{:,}', CAST(floor(cnt / 1000) AS BIGINT)) || 'K' AS cnt_label FROM path_extracts
