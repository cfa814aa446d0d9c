-- One current row per id: latest extracted_at, then greater encoder.
WITH current_vectors AS (
  SELECT id, shard, embedding, encoder, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, encoder DESC) AS rn
    FROM frame_vectors) WHERE rn = 1
)
SELECT * FROM current_vectors
