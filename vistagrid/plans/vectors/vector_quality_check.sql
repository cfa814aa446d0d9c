-- Status and norm of every distinct extraction.
WITH d AS (SELECT DISTINCT id, encoder, extracted_at, embedding FROM frame_vectors)
SELECT id, encoder, extracted_at, status, norm FROM (SELECT *, CASE
      WHEN embedding IS NULL THEN 'null'
      WHEN len(embedding) <> 64 THEN 'wrong_dim'
      WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
      WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
      WHEN abs(norm - 1) > 1e-3 THEN 'not_unit'
      ELSE 'ok'
    END AS status
  FROM (SELECT *, CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
          THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
        FROM d))
