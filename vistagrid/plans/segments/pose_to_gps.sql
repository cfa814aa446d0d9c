-- Flat-earth position from the vehicle translation.
SELECT DISTINCT segment, frame_no,
  37.7749 + vehicle_pose[8] / 111111.0 AS lat,
  -122.4194 + vehicle_pose[4] / 87824.73855561407 AS lon
FROM camera_frames WHERE len(vehicle_pose) = 16
