-- File frames inside the box lat 37.70..37.80, lon -122.50..-122.38.
WITH sidecar AS (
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
)
SELECT json_path, id, lat, lon FROM file_frames
WHERE lat BETWEEN 37.70 AND 37.80 AND lon BETWEEN -122.50 AND -122.38
