-- Trace every drift request hour by hour through the archived currents.
WITH seeds AS (
    SELECT *, request_id AS seed, NULL::VARCHAR AS tier, 1 AS sign, NULL::DOUBLE AS radius
    FROM $usable_drifts
)
SELECT
    seed AS request_id,
    step, step_time,
    round(lat, 5) AS lat,
    round(lon, 5) AS lon,
    round(u, 4) AS u_ms,
    round(v, 4) AS v_ms,
    round(sqrt(u * u + v * v), 4) AS speed_ms,
    round((degrees(atan2(u + 0.0, v + 0.0)) + 360) % 360, 1) AS direction_deg,
    resolution, no_data
FROM $traced
