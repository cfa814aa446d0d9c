-- 3x3 pinhole matrix of the first FRONT calibration with at least 4 intrinsic values.
WITH f AS (
  SELECT DISTINCT segment, frame_no,
    list_filter(calibrations, lambda x: x.name = 'FRONT' AND len(x.intrinsic) >= 4)[1].intrinsic AS k
  FROM camera_frames
)
SELECT segment, frame_no, [[k[1], 0.0, k[3]], [0.0, k[2], k[4]], [0.0, 0.0, 1.0]] AS intrinsics
FROM f WHERE k IS NOT NULL
