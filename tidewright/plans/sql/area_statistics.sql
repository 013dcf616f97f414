-- Summarise everything in each requested box, and show which answers the row limit cuts short.
WITH readings AS (
    SELECT
        request_id, u, v,
        sqrt(u::DOUBLE * u + v::DOUBLE * v) AS speed,
        count(*) OVER reading AS copies
    FROM $area_matches
    WINDOW reading AS (PARTITION BY request_id, obs_time, lat, lon)
    QUALIFY row_number() OVER (reading ORDER BY u, v) = 1
)
SELECT
    request_id,
    coalesce(sum(copies), 0)::BIGINT AS matched_rows,
    matched_rows > 10000 AS truncated,
    count(u) AS readings,
    avg(u) AS mean_u,
    avg(v) AS mean_v,
    avg(speed) AS mean_speed,
    max(speed) AS max_speed
FROM $usable_areas
LEFT JOIN readings USING (request_id)
GROUP BY request_id
