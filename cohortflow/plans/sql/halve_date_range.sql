-- Chunks of half the activity span of each customer.
WITH s AS (
  SELECT entity_id, CAST(min(event_ts) AS DATE) AS a, CAST(max(event_ts) AS DATE) AS b
  FROM activity_log WHERE event_ts IS NOT NULL GROUP BY entity_id
), k AS (
  SELECT *, greatest(CAST(ceil((b - a) / 2) AS INTEGER), 1) AS k FROM s
), c AS (
  SELECT entity_id, a, b, k, unnest(range(0, (b - a) // k + 1)) AS i FROM k
)
SELECT entity_id, CAST(i AS INTEGER) AS chunk_idx, CAST(a + CAST(i * k AS INTEGER) AS DATE) AS chunk_start,
       CAST(least(a + CAST(i * k + k - 1 AS INTEGER), b) AS DATE) AS chunk_end
FROM c
