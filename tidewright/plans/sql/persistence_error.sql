-- Measure per tier how wrong a reading is once it is 1 to 24 hours old, which is what a stalled feed costs.
WITH readings AS MATERIALIZED $readings,
aged AS (
    SELECT *, unnest(range(1, 25))::INT AS lag_hours
    FROM readings
),
errors AS (
    SELECT r.resolution, lag_hours, pow(r.u::DOUBLE - a.u, 2) + pow(r.v::DOUBLE - a.v, 2) AS squared
    FROM readings r
    JOIN aged a
        ON (a.resolution, a.lat, a.lon) = (r.resolution, r.lat, r.lon)
        AND epoch_us(a.obs_time) + lag_hours * 3600000000 = epoch_us(r.obs_time)
)
SELECT
    resolution, lag_hours,
    count(*) AS pairs,
    avg(sqrt(squared)) AS mean_error_ms,
    sqrt(avg(squared)) AS rms_error_ms
FROM errors
GROUP BY ALL
