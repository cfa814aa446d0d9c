-- Top-k usable vectors within 500 m on the ground of each valid request.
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
sidecar AS (
  SELECT DISTINCT path, body FROM frame_sidecars
),
quoted AS (
  -- JSON allows no NaN or Infinity literals; quote them so they cast to double.
  SELECT path, regexp_replace(body, '([\[,:]\s*)(-?NaN|-?Infinity)', '\1"\2"', 'g') AS b FROM sidecar
),
doc AS (
  SELECT path, CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT' THEN b::JSON END AS j FROM quoted
),
fields AS (
  SELECT path, j IS NOT NULL AS parsed,
    coalesce(list_has_all(json_keys(j), ['id', 'lat', 'lon', 'geohash', 'pose']), false) AS has_keys,
    json_extract_string(j, '$.id') AS id,
    TRY_CAST(json_extract_string(j, '$.lat') AS DOUBLE) AS lat,
    TRY_CAST(json_extract_string(j, '$.lon') AS DOUBLE) AS lon,
    json_extract_string(j, '$.geohash') AS geohash,
    TRY_CAST(json_extract(j, '$.pose') AS DOUBLE[][]) AS pose,
    TRY_CAST(json_extract(j, '$.intrinsics') AS DOUBLE[][]) AS intrinsics
  FROM doc
),
checked AS (
  SELECT *, CASE
      WHEN pose IS NULL THEN 'missing'
      WHEN NOT coalesce(len(pose) = 4 AND list_bool_and(list_transform(pose, lambda row: row IS NOT NULL AND len(row) = 4)), false) THEN 'shape'
      WHEN NOT (coalesce(abs((pose[4][1]) - (0.0)) <= 1e-05, false) AND coalesce(abs((pose[4][2]) - (0.0)) <= 1e-05, false) AND coalesce(abs((pose[4][3]) - (0.0)) <= 1e-05, false) AND coalesce(abs((pose[4][4]) - (1.0)) <= 2e-05, false)) THEN 'bottom_row'
      WHEN NOT (coalesce(abs((pose[1][1] * pose[1][1] + pose[2][1] * pose[2][1] + pose[3][1] * pose[3][1]) - (1.0)) <= 2e-05, false)
        AND coalesce(abs((pose[1][1] * pose[1][2] + pose[2][1] * pose[2][2] + pose[3][1] * pose[3][2]) - (0.0)) <= 1e-05, false)
        AND coalesce(abs((pose[1][1] * pose[1][3] + pose[2][1] * pose[2][3] + pose[3][1] * pose[3][3]) - (0.0)) <= 1e-05, false)
        AND coalesce(abs((pose[1][2] * pose[1][1] + pose[2][2] * pose[2][1] + pose[3][2] * pose[3][1]) - (0.0)) <= 1e-05, false)
        AND coalesce(abs((pose[1][2] * pose[1][2] + pose[2][2] * pose[2][2] + pose[3][2] * pose[3][2]) - (1.0)) <= 2e-05, false)
        AND coalesce(abs((pose[1][2] * pose[1][3] + pose[2][2] * pose[2][3] + pose[3][2] * pose[3][3]) - (0.0)) <= 1e-05, false)
        AND coalesce(abs((pose[1][3] * pose[1][1] + pose[2][3] * pose[2][1] + pose[3][3] * pose[3][1]) - (0.0)) <= 1e-05, false)
        AND coalesce(abs((pose[1][3] * pose[1][2] + pose[2][3] * pose[2][2] + pose[3][3] * pose[3][2]) - (0.0)) <= 1e-05, false)
        AND coalesce(abs((pose[1][3] * pose[1][3] + pose[2][3] * pose[2][3] + pose[3][3] * pose[3][3]) - (1.0)) <= 2e-05, false)) THEN 'orthogonal'
      WHEN NOT coalesce(abs((pose[1][1] * (pose[2][2] * pose[3][3] - pose[2][3] * pose[3][2]) - pose[1][2] * (pose[2][1] * pose[3][3] - pose[2][3] * pose[3][1]) + pose[1][3] * (pose[2][1] * pose[3][2] - pose[2][2] * pose[3][1])) - (1.0)) <= 2e-05, false) THEN 'determinant'
    END AS pose_reason FROM fields
),
jpg AS (
  SELECT DISTINCT path AS image_path, substr(path, 1, len(path) - 4) || '.json' AS json_path, length, content
  FROM frame_images WHERE ends_with(path, '.jpg')
),
pairs AS (
  SELECT c.*, c.path AS json_path, jpg.image_path, jpg.length, jpg.content,
    CASE WHEN starts_with(c.path, '/data/frames/') THEN split_part(substr(c.path, 14), '/', 1) END AS shard,
    CASE
      WHEN NOT parsed OR NOT has_keys OR id IS NULL OR geohash IS NULL THEN 'bad_json'
      WHEN lat IS NULL OR lon IS NULL OR abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
      WHEN pose_reason IS NOT NULL THEN 'bad_pose'
      WHEN length = 0 THEN 'empty_image'
      ELSE 'accepted'
    END AS outcome
  FROM checked c JOIN jpg ON c.path = jpg.json_path
),
file_frames AS (
  SELECT json_path, id, lat, lon, geohash, shard, pose, intrinsics, content AS image
  FROM pairs WHERE outcome = 'accepted'
),
framepos AS (
  SELECT id, arg_min(json_path, json_path) AS json_path, arg_min(lat, json_path) AS lat,
    arg_min(lon, json_path) AS lon, arg_min(geohash, json_path) AS geohash
  FROM file_frames GROUP BY id
),
cand AS (SELECT u.id, u.embedding, f.lat, f.lon FROM usable u JOIN framepos f ON u.id = f.id),
p AS (
  SELECT r.query_id, r.k, c.id, list_sum(list_transform(range(1, len(r.embedding) + 1), lambda i: (r.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE) * (r.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE))) AS distance,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(c.lat) - radians(r.lat)) / 2), 2) + cos(radians(r.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(r.lon)) / 2), 2)))) AS metres
  FROM requests r CROSS JOIN cand c
)
SELECT query_id, rank, id, distance, metres FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM p WHERE metres <= 500)
WHERE rank <= k
