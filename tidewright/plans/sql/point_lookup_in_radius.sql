-- Answer point requests from the finest tier that really covers the place, never with a far-away reading.
SELECT request_id, resolution, obs_time, lat, lon, u, v, distance_deg
FROM $point_candidates
WHERE (tier IS NULL OR tier = resolution) AND distance_deg < 0.05::DOUBLE
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY res_rank, distance_deg, gap, obs_time, lat, lon, u, v
) = 1
