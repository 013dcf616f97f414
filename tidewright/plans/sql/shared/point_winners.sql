-- Each point request's nearest candidate in its own tier or the finest.
SELECT *
FROM $point_candidates
WHERE tier IS NULL OR tier = resolution
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY res_rank, distance_deg, gap, obs_time, lat, lon, u, v
) = 1
