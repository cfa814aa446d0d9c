-- What a refresh does to each shard, from the usable current vectors before 2026-06-01 and of the whole table.
WITH states AS (
  SELECT 0 AS state, * FROM frame_vectors WHERE extracted_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
  UNION ALL SELECT 1, * FROM frame_vectors
),
latest AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY state, id ORDER BY extracted_at DESC, encoder DESC) = 1
),
usable AS (
  SELECT state, shard, id, embedding FROM latest
  WHERE len(embedding) = 64 AND NOT list_contains(list_transform(embedding, lambda x: isfinite(x)), false)
    AND abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) - 1) <= 0.001
),
shards AS (
  SELECT shard, count(*) FILTER (state = 0) AS vectors_before, count(*) FILTER (state = 1) AS vectors_after,
    list({'id': id, 'embedding': embedding} ORDER BY id) FILTER (state = 0) AS old,
    list({'id': id, 'embedding': embedding} ORDER BY id) FILTER (state = 1) AS new
  FROM usable GROUP BY shard
)
SELECT shard, vectors_before, vectors_after,
  CASE WHEN vectors_before = 0 THEN 'added' WHEN vectors_after = 0 THEN 'removed'
    WHEN old = new THEN 'kept' ELSE 'rebuilt' END AS action
FROM shards
