-- Time step, planar distance and speed since the previous valid frame.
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
)
SELECT segment, frame_no, dt_sec, metres, CASE WHEN dt_sec > 0 THEN metres / dt_sec END AS speed
FROM trajectory
