-- Per camera name: frames with its image, calibration, both, and repeated images.
WITH f AS (SELECT DISTINCT segment, frame_no, images, calibrations FROM camera_frames),
n AS (
  SELECT images, calibrations, unnest(list_distinct(list_concat(
    list_transform(images, lambda x: x.name), list_transform(calibrations, lambda x: x.name)))) AS camera
  FROM f
)
SELECT camera,
  count(*) FILTER (WHERE len(list_filter(images, lambda x: x.name = camera)) > 0) AS with_image,
  count(*) FILTER (WHERE len(list_filter(calibrations, lambda x: x.name = camera)) > 0) AS with_calibration,
  count(*) FILTER (WHERE len(list_filter(images, lambda x: x.name = camera)) > 0
                     AND len(list_filter(calibrations, lambda x: x.name = camera)) > 0) AS with_both,
  count(*) FILTER (WHERE len(list_filter(images, lambda x: x.name = camera)) > 1) AS repeated
FROM n WHERE camera IS NOT NULL GROUP BY camera
