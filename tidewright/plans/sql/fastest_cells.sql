-- Rank the cells with the fastest current per tier and day.
WITH peaks AS (
    SELECT *
    FROM $readings
    QUALIFY row_number() OVER (PARTITION BY resolution, obs_day, lat, lon ORDER BY speed DESC, obs_time) = 1
)
SELECT
    resolution, obs_day,
    (row_number() OVER (PARTITION BY resolution, obs_day ORDER BY speed DESC, lat, lon))::INT AS place,
    lat, lon,
    obs_time AS peak_time,
    speed AS peak_speed
FROM peaks
QUALIFY place <= 10
