-- Pairs of usable vectors of one shard within squared distance 0.001.
WITH current_vectors AS (
  SELECT id, shard, embedding, encoder, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, encoder DESC) AS rn
    FROM frame_vectors) WHERE rn = 1
),
usable AS (
  SELECT id, shard, embedding FROM (SELECT *, CASE
      WHEN embedding IS NULL THEN 'null'
      WHEN len(embedding) <> 64 THEN 'wrong_dim'
      WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
      WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
      WHEN abs(norm - 1) > 1e-3 THEN 'not_unit'
      ELSE 'ok'
    END AS status
  FROM (SELECT *, CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
          THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
        FROM current_vectors)) WHERE status = 'ok'
),
p AS (
  SELECT a.shard, a.id AS id_a, b.id AS id_b, list_sum(list_transform(range(1, len(a.embedding) + 1), lambda i: (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE) * (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE))) AS distance
  FROM usable a JOIN usable b ON a.shard = b.shard AND a.id < b.id
)
SELECT * FROM p WHERE distance <= 0.001
