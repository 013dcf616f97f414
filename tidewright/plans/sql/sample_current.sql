-- Tag every requested position with the current there and with where it would drift in an hour.
WITH nearest AS (
    SELECT request_id, resolution, decimal_u, decimal_v, decimal_lat, decimal_lon
    FROM $point_candidates
    WHERE gap <= 35 * 60000000::BIGINT
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY res_rank, distance_deg, gap, obs_time, lat, lon, u, v
    ) = 1
)
SELECT
    request_id, resolution,
    coalesce(decimal_u, 0) AS u,
    coalesce(decimal_v, 0) AS v,
    coalesce(decimal_lat, at_lat) AS data_lat,
    coalesce(decimal_lon, at_lon) AS data_lon,
    at_lat + v * 3600 / 111000 AS next_lat,
    at_lon + u * 3600 / (111000 * cos(radians(at_lat))) AS next_lon
FROM $usable_points
LEFT JOIN nearest USING (request_id)
