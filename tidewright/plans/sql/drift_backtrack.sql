-- Trace found objects backward in time to estimate where they came from.
WITH seeds AS (
    SELECT *, request_id AS seed, NULL::VARCHAR AS tier, -1 AS sign, NULL::DOUBLE AS radius
    FROM $usable_drifts
)
SELECT
    seed AS request_id,
    step, step_time,
    round(lat, 5) AS lat,
    round(lon, 5) AS lon,
    resolution, no_data
FROM $traced
