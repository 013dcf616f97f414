-- Find readings that jump away from their own cell's previous and next hour.
WITH readings AS MATERIALIZED (
    SELECT *, epoch_us(obs_time) AS micros
    FROM $readings
)
SELECT
    r.resolution, r.obs_time, r.lat, r.lon, r.u, r.v,
    sqrt(
        least(
            pow(r.u::DOUBLE - b.u, 2) + pow(r.v::DOUBLE - b.v, 2),
            pow(r.u::DOUBLE - a.u, 2) + pow(r.v::DOUBLE - a.v, 2)
        )
    ) AS jump_ms,
    (b.u::DOUBLE + a.u) / 2 AS expected_u,
    (b.v::DOUBLE + a.v) / 2 AS expected_v
FROM readings r
JOIN readings b ON (b.resolution, b.lat, b.lon, b.micros) = (r.resolution, r.lat, r.lon, r.micros - 3600000000)
JOIN readings a ON (a.resolution, a.lat, a.lon, a.micros) = (r.resolution, r.lat, r.lon, r.micros + 3600000000)
WHERE jump_ms > 0.6::DOUBLE
