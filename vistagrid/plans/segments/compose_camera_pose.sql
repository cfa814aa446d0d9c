-- Camera pose V x E from the vehicle pose and the first FRONT extrinsic of 16 values.
WITH f AS (
  SELECT DISTINCT segment, frame_no, vehicle_pose AS v,
    list_filter(calibrations, lambda x: x.name = 'FRONT' AND len(x.extrinsic) = 16)[1].extrinsic AS e
  FROM camera_frames WHERE len(vehicle_pose) = 16
)
SELECT segment, frame_no,
  list_transform(range(4), lambda r: list_transform(range(4), lambda c:
    v[4 * r + 1] * e[c + 1] + v[4 * r + 2] * e[4 + c + 1] + v[4 * r + 3] * e[8 + c + 1] + v[4 * r + 4] * e[12 + c + 1])) AS pose
FROM f WHERE e IS NOT NULL
