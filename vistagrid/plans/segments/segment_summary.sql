-- One row per segment: frames, span, path, missing FRONT, bad poses, clock faults.
WITH valid AS (
  SELECT DISTINCT segment, frame_no, timestamp_micros, vehicle_pose[4] AS tx, vehicle_pose[8] AS ty
  FROM camera_frames
  WHERE len(vehicle_pose) = 16
    AND list_bool_and(list_transform(vehicle_pose, lambda x: x IS NOT NULL AND isfinite(x)))
),
stepped AS (
  SELECT *, lag(timestamp_micros) OVER w AS pts, lag(tx) OVER w AS ptx, lag(ty) OVER w AS pty
  FROM valid WINDOW w AS (PARTITION BY segment ORDER BY frame_no)
),
trajectory AS (
  SELECT segment, frame_no, (timestamp_micros - pts) / 1e6 AS dt_sec,
    sqrt((tx - ptx) * (tx - ptx) + (ty - pty) * (ty - pty)) AS metres
  FROM stepped
),
f AS (
  SELECT DISTINCT segment, frame_no, timestamp_micros,
    len(list_filter(images, lambda x: x.name = 'FRONT')) = 0 AS no_front,
    NOT coalesce(len(vehicle_pose) = 16
      AND list_bool_and(list_transform(vehicle_pose, lambda x: x IS NOT NULL AND isfinite(x))), false) AS bad_pose
  FROM camera_frames
),
c AS (
  SELECT *, coalesce(timestamp_micros <= lag(timestamp_micros) OVER (PARTITION BY segment ORDER BY frame_no), false) AS clock_back
  FROM f
),
s AS (
  SELECT segment, count(*) AS frames, min(timestamp_micros) AS first_ts, max(timestamp_micros) AS last_ts,
    count(*) FILTER (WHERE no_front) AS no_front, count(*) FILTER (WHERE bad_pose) AS bad_pose,
    count(*) FILTER (WHERE clock_back) AS clock_back
  FROM c GROUP BY segment
),
p AS (SELECT segment, sum(metres) AS path FROM trajectory GROUP BY segment)
SELECT s.segment, frames, first_ts, last_ts, (last_ts - first_ts) / 1e6 AS duration_sec,
  coalesce(p.path, 0.0) AS path_metres, no_front, bad_pose, clock_back
FROM s LEFT JOIN p ON s.segment = p.segment
