-- Top-k usable vectors of each valid request's own shard.
WITH req AS (
  SELECT DISTINCT query_id, lat, lon, embedding, k FROM geo_queries
),
req_cells AS (
  SELECT *, CASE WHEN (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) THEN least(greatest(ceil(lon / 360 * pow(2, 30))::BIGINT + (1::BIGINT << 29) - 1, 0), (1::BIGINT << 30) - 1) END AS gx,
    CASE WHEN (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) THEN least(greatest(ceil(lat / 180 * pow(2, 30))::BIGINT + (1::BIGINT << 29) - 1, 0), (1::BIGINT << 30) - 1) END AS gy FROM req
),
req_hash AS (
  SELECT query_id, lat, lon, embedding, coalesce(k, 10) AS k,
    CASE WHEN gx IS NOT NULL THEN array_to_string(list_transform(range(12), lambda j: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: ((((CASE WHEN (5 * j + b) % 2 = 0 THEN gx ELSE gy END) >> (29 - (5 * j + b) // 2)) & 1) << (4 - b))))::INT, 1)), '') END AS geohash
  FROM req_cells
),
requests AS (
  SELECT *, substr(geohash, 1, 5) AS shard FROM req_hash
  WHERE geohash IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
),
current_vectors AS (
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
  SELECT r.query_id, r.shard, r.k, u.id, list_sum(list_transform(range(1, len(r.embedding) + 1), lambda i: (r.embedding[i]::DOUBLE - u.embedding[i]::DOUBLE) * (r.embedding[i]::DOUBLE - u.embedding[i]::DOUBLE))) AS distance
  FROM requests r JOIN usable u ON r.shard = u.shard
)
SELECT query_id, shard, rank, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM p)
WHERE rank <= k
