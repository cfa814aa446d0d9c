-- Contrastive loss of each run's latest complete checkpoint on stored image vectors.
WITH expected(kind, name) AS (
  VALUES
    ('model', 'pose_mlp.0.weight'),
    ('model', 'pose_mlp.0.bias'),
    ('model', 'pose_mlp.2.weight'),
    ('model', 'pose_mlp.2.bias'),
    ('optimizer', 'exp_avg.pose_mlp.0.weight'),
    ('optimizer', 'exp_avg.pose_mlp.0.bias'),
    ('optimizer', 'exp_avg.pose_mlp.2.weight'),
    ('optimizer', 'exp_avg.pose_mlp.2.bias'),
    ('optimizer', 'exp_avg_sq.pose_mlp.0.weight'),
    ('optimizer', 'exp_avg_sq.pose_mlp.0.bias'),
    ('optimizer', 'exp_avg_sq.pose_mlp.2.weight'),
    ('optimizer', 'exp_avg_sq.pose_mlp.2.bias')
),
tensors AS (
  SELECT run_id, epoch, kind, name, any_value(shape) AS shape, any_value("values") AS vals,
    count(*) AS copies, max(loss) AS loss, max(step) AS step
  FROM model_tensors GROUP BY run_id, epoch, kind, name
),
tensor_checks AS (
  SELECT t.*, len(vals) = list_aggregate(shape, 'product') AS good_length,
    e.name IS NOT NULL AS is_expected
  FROM tensors t LEFT JOIN expected e ON t.kind = e.kind AND t.name = e.name
),
integrity AS (
  SELECT run_id, epoch, count(*) AS tensors,
    12 - count(*) FILTER (WHERE is_expected) AS missing,
    count(*) FILTER (WHERE NOT good_length) AS bad_length,
    sum(copies) - count(*) AS repeated,
    count(*) FILTER (WHERE is_expected AND good_length) = 12 AS complete,
    max(loss) AS loss, max(step) AS step
  FROM tensor_checks GROUP BY run_id, epoch
),
latest AS (
  SELECT run_id, max(epoch) AS checkpoint_epoch, arg_max(loss, epoch) AS loss, arg_max(step, epoch) AS step
  FROM integrity WHERE complete GROUP BY run_id
),
w AS (
  SELECT t.run_id, any_value(l.checkpoint_epoch) AS epoch,
    any_value(t.vals) FILTER (WHERE t.name = 'pose_mlp.0.weight') AS w0,
    any_value(t.vals) FILTER (WHERE t.name = 'pose_mlp.0.bias') AS b0,
    any_value(t.vals) FILTER (WHERE t.name = 'pose_mlp.2.weight') AS w2,
    any_value(t.vals) FILTER (WHERE t.name = 'pose_mlp.2.bias') AS b2
  FROM tensors t JOIN latest l ON t.run_id = l.run_id AND t.epoch = l.checkpoint_epoch
  WHERE t.kind = 'model'
  GROUP BY t.run_id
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
one_frame AS (
  SELECT id, arg_min(pose, json_path) AS pose FROM file_frames GROUP BY id
),
x AS (
  SELECT id, list_transform(flatten(pose), lambda a: a::FLOAT::DOUBLE) AS x FROM one_frame
),
h AS (
  SELECT x.*, w.*, list_transform(range(32), lambda i:
    greatest(0.0, list_sum(list_transform(range(16), lambda j: w0[16 * i + j + 1] * x[j + 1])) + b0[i + 1])) AS h
  FROM x CROSS JOIN w
),
y AS (
  SELECT run_id, epoch, id, list_transform(range(64), lambda o:
    list_sum(list_transform(range(32), lambda i: w2[32 * o + i + 1] * h[i + 1])) + b2[o + 1]) AS y
  FROM h
),
pose_emb AS (
  SELECT run_id, epoch, id,
    list_transform(y, lambda a: (a / greatest(sqrt(list_sum(list_transform(y, lambda b: b * b))), 1e-12))::FLOAT) AS p
  FROM y
),
current_vectors AS (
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
run_pairs AS (
  SELECT e.run_id, e.epoch, n.shard, n.id, list_transform(n.v, lambda a: a::DOUBLE) AS v,
    list_transform(e.p, lambda a: a::DOUBLE) AS p
  FROM pose_emb e JOIN normed n ON e.id = n.id
  WHERE NOT list_bool_or(list_transform(e.p, lambda a: a IS NULL OR isnan(a) OR isinf(a)))
),
batched AS (
  SELECT *, shard || ':' || ((row_number() OVER (PARTITION BY run_id, shard ORDER BY id) - 1) // 16) AS batch_id
  FROM run_pairs
),
logits AS (
  SELECT a.run_id, a.batch_id, a.id AS row_id, b.id AS col_id,
    list_sum(list_transform(range(1, len(a.v) + 1), lambda i: a.v[i] * b.p[i])) / 0.07 AS logit
  FROM batched a JOIN batched b ON a.run_id = b.run_id AND a.batch_id = b.batch_id
),
by_row AS (
  SELECT run_id, batch_id, row_id AS id, max(logit) + ln(sum(exp(logit - m))) AS lse
  FROM (SELECT *, max(logit) OVER (PARTITION BY run_id, batch_id, row_id) AS m FROM logits)
  GROUP BY run_id, batch_id, row_id
),
by_col AS (
  SELECT run_id, batch_id, col_id AS id, max(logit) + ln(sum(exp(logit - m))) AS lse
  FROM (SELECT *, max(logit) OVER (PARTITION BY run_id, batch_id, col_id) AS m FROM logits)
  GROUP BY run_id, batch_id, col_id
),
diag AS (SELECT run_id, batch_id, row_id AS id, logit AS d FROM logits WHERE row_id = col_id),
losses AS (
  SELECT d.run_id, d.batch_id, count(*) AS n, (avg(r.lse - d.d) + avg(c.lse - d.d)) / 2 AS loss
  FROM diag d JOIN by_row r ON d.run_id = r.run_id AND d.batch_id = r.batch_id AND d.id = r.id
  JOIN by_col c ON d.run_id = c.run_id AND d.batch_id = c.batch_id AND d.id = c.id
  GROUP BY d.run_id, d.batch_id
)
SELECT l.run_id, any_value(w.epoch)::INT AS epoch, count(*) AS batches, sum(n) AS pairs, avg(loss) AS mean_loss
FROM losses l JOIN w ON l.run_id = w.run_id GROUP BY l.run_id
