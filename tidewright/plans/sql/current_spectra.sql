-- Show per tier and area how the currents' variation divides among periods from two hours to a week.
WITH anomalies AS (
    SELECT
        resolution, lat, lon,
        date_trunc('week', obs_time) AS monday,
        date_diff('hour', monday, obs_time) AS t,
        count(*) OVER segment AS n,
        u - avg(u) OVER segment AS x,
        v - avg(v) OVER segment AS y
    FROM $readings
    WHERE obs_time = date_trunc('hour', obs_time)
    WINDOW segment AS (PARTITION BY resolution, lat, lon, date_trunc('week', obs_time))
),
terms AS (
    SELECT *, 2 * pi() * k * t / 168 AS angle
    FROM (SELECT *, unnest(range(-83, 85)) AS k FROM anomalies WHERE n >= 84)
    WHERE k <> 0
),
powers AS (
    SELECT
        resolution, lat, lon, k,
        (pow(sum(x * cos(angle) + y * sin(angle)), 2) + pow(sum(y * cos(angle) - x * sin(angle)), 2))
            / (168 * n) AS power
    FROM terms
    GROUP BY resolution, lat, lon, monday, k, n
)
SELECT
    resolution,
    floor(lat::DOUBLE * 4)::INT AS tile_row,
    floor(lon::DOUBLE * 4)::INT AS tile_col,
    k::INT AS cycles_per_week,
    count(*) AS segments,
    avg(power) AS power
FROM powers
GROUP BY ALL
