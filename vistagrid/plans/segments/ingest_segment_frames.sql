-- Accepted frame records of the segment ingest (camera FRONT, no limit, prefix 5).
WITH raw AS (
  SELECT DISTINCT segment, frame_no, timestamp_micros, vehicle_pose AS v,
    list_filter(images, lambda x: x.name = 'FRONT')[1] AS img,
    list_filter(calibrations, lambda x: x.name = 'FRONT')[1] AS cal
  FROM camera_frames
),
cam AS (
  SELECT *, img IS NOT NULL AND cal IS NOT NULL AND coalesce(len(v) = 16, false) AS has_camera FROM raw
),
composed AS (
  SELECT segment, frame_no, timestamp_micros, has_camera, img.image AS image,
    CASE WHEN has_camera THEN list_transform(range(4), lambda r: list_transform(range(4), lambda k:
      v[4 * r + 1] * cal.extrinsic[k + 1] + v[4 * r + 2] * cal.extrinsic[4 + k + 1]
      + v[4 * r + 3] * cal.extrinsic[8 + k + 1] + v[4 * r + 4] * cal.extrinsic[12 + k + 1])) END AS pose,
    CASE WHEN has_camera THEN 37.7749 + v[8] / 111111.0 END AS lat,
    CASE WHEN has_camera THEN -122.4194 + v[4] / 87824.73855561407 END AS lon,
    CASE WHEN has_camera THEN [[cal.intrinsic[1]::DOUBLE, 0.0, cal.intrinsic[3]::DOUBLE], [0.0, cal.intrinsic[2]::DOUBLE, cal.intrinsic[4]::DOUBLE], [0.0, 0.0, 1.0]] END AS intrinsics
  FROM cam
),
classified AS (
  SELECT *, CASE
      WHEN NOT has_camera THEN 'no_camera'
      WHEN (CASE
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
    END) IS NOT NULL THEN 'bad_pose'
      WHEN isnan(lat) OR isnan(lon) THEN 'bad_position'
      ELSE 'accepted'
    END AS outcome
  FROM composed
),
seg_frames AS (
  SELECT md5(segment || ':' || frame_no) AS id, segment, frame_no, timestamp_micros, lat, lon,
    CASE WHEN (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) THEN least(greatest(ceil(lon / 360 * pow(2, 30))::BIGINT + (1::BIGINT << 29) - 1, 0), (1::BIGINT << 30) - 1) END AS gx,
    CASE WHEN (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) THEN least(greatest(ceil(lat / 180 * pow(2, 30))::BIGINT + (1::BIGINT << 29) - 1, 0), (1::BIGINT << 30) - 1) END AS gy, pose, intrinsics, image
  FROM classified WHERE outcome = 'accepted'
)
SELECT id, segment, frame_no, timestamp_micros, lat, lon,
  CASE WHEN gx IS NOT NULL THEN array_to_string(list_transform(range(12), lambda j: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: ((((CASE WHEN (5 * j + b) % 2 = 0 THEN gx ELSE gy END) >> (29 - (5 * j + b) // 2)) & 1) << (4 - b))))::INT, 1)), '') END AS geohash,
  substr(CASE WHEN gx IS NOT NULL THEN array_to_string(list_transform(range(12), lambda j: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: ((((CASE WHEN (5 * j + b) % 2 = 0 THEN gx ELSE gy END) >> (29 - (5 * j + b) // 2)) & 1) << (4 - b))))::INT, 1)), '') END, 1, 5) AS shard,
  pose, intrinsics, image
FROM seg_frames
