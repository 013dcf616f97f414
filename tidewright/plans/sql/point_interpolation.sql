-- Estimate the current at each requested point from its four nearest cells.
WITH snapshot AS (
    SELECT *
    FROM $point_candidates
    WHERE tier IS NULL OR tier = resolution
    QUALIFY rank() OVER (PARTITION BY request_id ORDER BY res_rank, gap, obs_time) = 1
        AND row_number() OVER (PARTITION BY request_id, resolution, obs_time, lat, lon ORDER BY u, v) = 1
),
nearest AS (
    SELECT *, 1 / (distance_deg * distance_deg + 1e-12) AS weight
    FROM snapshot
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_deg, lat, lon) <= 4
)
SELECT
    request_id, resolution, obs_time,
    count(*)::INT AS neighbours,
    max(distance_deg) AS farthest_deg,
    sum(weight * u) / sum(weight) AS u,
    sum(weight * v) / sum(weight) AS v
FROM nearest
GROUP BY ALL
