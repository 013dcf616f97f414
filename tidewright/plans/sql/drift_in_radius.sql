-- Trace drift with only the currents measured near the object, switching tiers as it moves.
WITH seeds AS (
    SELECT *, request_id AS seed, NULL::VARCHAR AS tier, 1 AS sign, 0.05::DOUBLE AS radius
    FROM $usable_drifts
)
SELECT
    seed AS request_id,
    step, step_time,
    round(lat, 5) AS lat,
    round(lon, 5) AS lon,
    resolution, no_data
FROM $traced
