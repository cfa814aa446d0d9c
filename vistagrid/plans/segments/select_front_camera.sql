-- Image and calibration of the first FRONT entries of each distinct raw frame.
WITH f AS (
  SELECT segment, frame_no,
    list_filter(images, lambda x: x.name = 'FRONT') AS imgs,
    list_filter(calibrations, lambda x: x.name = 'FRONT') AS cals
  FROM camera_frames
)
SELECT DISTINCT segment, frame_no, imgs[1].image AS image, cals[1].extrinsic AS extrinsic,
  cals[1].intrinsic AS intrinsic
FROM f WHERE len(imgs) > 0 AND len(cals) > 0
