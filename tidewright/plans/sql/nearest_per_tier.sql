-- Show each tier's nearest reading to every point request side by side, with its distance.
SELECT
    request_id, resolution, obs_time, lat, lon, u, v, distance_deg,
    2 * 3440.065 * asin(
        sqrt(
            pow(sin(radians(lat - at_lat) / 2), 2)
                + cos(radians(at_lat)) * cos(radians(lat)) * pow(sin(radians(lon - at_lon) / 2), 2)
        )
    ) AS distance_nm
FROM $point_candidates
QUALIFY row_number() OVER (
    PARTITION BY request_id, resolution ORDER BY distance_deg, gap, obs_time, lat, lon, u, v
) = 1
