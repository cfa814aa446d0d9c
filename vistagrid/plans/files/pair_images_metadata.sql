-- Each '.jpg' image with the sidecar of the same folder and stem.
SELECT DISTINCT s.path AS json_path, i.path AS image_path,
  regexp_extract(s.path, '^(.*)/[^/]*$', 1) AS directory,
  regexp_extract(s.path, '([^/]*)\.[^./]*$', 1) AS stem
FROM frame_sidecars s JOIN frame_images i
  ON ends_with(i.path, '.jpg') AND s.path = substr(i.path, 1, len(i.path) - 4) || '.json'
