-- First 50 frames with a FRONT image and calibration per segment.
WITH f AS (
  SELECT DISTINCT segment, frame_no FROM camera_frames
  WHERE len(list_filter(images, lambda x: x.name = 'FRONT')) > 0
    AND len(list_filter(calibrations, lambda x: x.name = 'FRONT')) > 0
)
SELECT segment, frame_no FROM (
  SELECT segment, frame_no, row_number() OVER (PARTITION BY segment ORDER BY frame_no) AS rn FROM f)
WHERE rn <= 50
