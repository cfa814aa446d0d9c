-- Current non-null embeddings scaled to unit length.
WITH current_vectors AS (
  SELECT id, shard, embedding, encoder, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, encoder DESC) AS rn
    FROM frame_vectors) WHERE rn = 1
),
n AS (
  SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
  FROM current_vectors WHERE embedding IS NOT NULL
)
SELECT id, shard, list_transform(embedding, lambda x: (x::DOUBLE / greatest(norm, 1e-12))::FLOAT) AS embedding FROM n
