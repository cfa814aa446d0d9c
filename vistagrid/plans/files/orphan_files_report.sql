-- Files that cannot be paired, and why.
WITH s AS (SELECT DISTINCT path FROM frame_sidecars),
i AS (SELECT DISTINCT path FROM frame_images),
j AS (SELECT path, substr(path, 1, len(path) - 4) || '.json' AS jp FROM i WHERE ends_with(path, '.jpg'))
SELECT path, 'json' AS kind, 'no_image' AS reason FROM s WHERE path NOT IN (SELECT jp FROM j)
UNION ALL
SELECT path, 'image' AS kind, 'no_sidecar' AS reason FROM j WHERE jp NOT IN (SELECT path FROM s)
UNION ALL
SELECT path, 'image' AS kind, 'other_extension' AS reason FROM i WHERE NOT ends_with(path, '.jpg')
