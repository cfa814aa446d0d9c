-- Each request's shard at prefix lengths 3, 5 and 7.
WITH q AS (SELECT DISTINCT query_id, lat, lon FROM geo_queries),
c AS (SELECT query_id, CASE WHEN (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) THEN least(greatest(ceil(lon / 360 * pow(2, 30))::BIGINT + (1::BIGINT << 29) - 1, 0), (1::BIGINT << 30) - 1) END AS gx,
    CASE WHEN (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) THEN least(greatest(ceil(lat / 180 * pow(2, 30))::BIGINT + (1::BIGINT << 29) - 1, 0), (1::BIGINT << 30) - 1) END AS gy FROM q),
h AS (SELECT query_id, array_to_string(list_transform(range(12), lambda j: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: ((((CASE WHEN (5 * j + b) % 2 = 0 THEN gx ELSE gy END) >> (29 - (5 * j + b) // 2)) & 1) << (4 - b))))::INT, 1)), '') AS geohash FROM c WHERE gx IS NOT NULL)
SELECT query_id, n AS prefix_length, substr(geohash, 1, n) AS shard
FROM h CROSS JOIN (SELECT unnest([3, 5, 7]) AS n)
