-- Cosine between the old- and new-encoder vectors of frames extracted by both, per shard.
WITH latest AS (
  SELECT id, encoder, arg_max(shard, extracted_at) AS shard, arg_max(embedding, extracted_at) AS embedding
  FROM frame_vectors WHERE encoder IN ('enc-2026.01', 'enc-2026.04') GROUP BY id, encoder
),
q AS (SELECT *, CASE
      WHEN embedding IS NULL THEN 'null'
      WHEN len(embedding) <> 64 THEN 'wrong_dim'
      WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
      WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
      WHEN abs(norm - 1) > 1e-3 THEN 'not_unit'
      ELSE 'ok'
    END AS status
  FROM (SELECT *, CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
          THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
        FROM latest)),
ok AS (SELECT * FROM q WHERE status = 'ok'),
pairs AS (
  SELECT n.shard, list_sum(list_transform(range(1, len(n.embedding) + 1), lambda i: n.embedding[i]::DOUBLE * o.embedding[i]::DOUBLE)) / (n.norm * o.norm) AS cosine
  FROM ok n JOIN ok o ON n.id = o.id AND n.encoder = 'enc-2026.04' AND o.encoder = 'enc-2026.01'
)
SELECT shard, count(*) AS pairs, avg(cosine) AS mean_cosine, min(cosine) AS min_cosine FROM pairs GROUP BY shard
