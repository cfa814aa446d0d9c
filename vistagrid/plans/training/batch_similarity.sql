-- In-batch logits between stored image vectors and their neighbour-sum partners.
WITH current_vectors AS (
  SELECT id, shard, embedding FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, encoder DESC) AS rn
    FROM frame_vectors) WHERE rn = 1
),
normed AS (
  SELECT id, shard, list_transform(embedding, lambda x: (x::DOUBLE / greatest(norm, 1e-12))::FLOAT) AS v
  FROM (SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
        FROM current_vectors
        WHERE embedding IS NOT NULL AND len(embedding) = 64
          AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x)))
          AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0)))
  WHERE abs(norm - 1) <= 1e-3
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY id) - 1 AS pos, count(*) OVER (PARTITION BY shard) AS n
  FROM normed
),
summed AS (
  SELECT a.shard, a.id, a.pos, list_transform(range(1, len(a.v) + 1), lambda i: a.v[i]::DOUBLE + b.v[i]::DOUBLE) AS s, a.v
  FROM numbered a JOIN numbered b ON a.shard = b.shard AND b.pos = (a.pos + 1) % a.n
),
pairs AS (
  SELECT shard || ':' || (pos // 16) AS batch_id, id, list_transform(v, lambda x: x::DOUBLE) AS v,
    list_transform(s, lambda x: x / greatest(sqrt(list_sum(list_transform(s, lambda y: y * y))), 1e-12)) AS p
  FROM summed
),
logits AS (
  SELECT a.batch_id, a.id AS row_id, b.id AS col_id,
    list_sum(list_transform(range(1, len(a.v) + 1), lambda i: a.v[i] * b.p[i])) / 0.07 AS logit
  FROM pairs a JOIN pairs b ON a.batch_id = b.batch_id
)
SELECT * FROM logits
