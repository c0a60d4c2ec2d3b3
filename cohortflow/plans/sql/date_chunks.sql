-- Seven-day chunks of each customer's activity span.
WITH s AS (
  SELECT entity_id, CAST(min(event_ts) AS DATE) AS a, CAST(max(event_ts) AS DATE) AS b
  FROM activity_log WHERE event_ts IS NOT NULL GROUP BY entity_id
), c AS (
  SELECT entity_id, a, b, unnest(range(0, (b - a) // 7 + 1)) AS i FROM s
)
SELECT entity_id, CAST(i AS INTEGER) AS chunk_idx, CAST(a + CAST(i * 7 AS INTEGER) AS DATE) AS chunk_start,
       CAST(least(a + CAST(i * 7 + 6 AS INTEGER), b) AS DATE) AS chunk_end
FROM c
