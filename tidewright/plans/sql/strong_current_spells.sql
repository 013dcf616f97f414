-- Find every unbroken spell of three or more hours in which a cell ran at one knot or more.
WITH strong AS (
    SELECT
        *,
        obs_time IS DISTINCT FROM lag(obs_time) OVER (PARTITION BY resolution, lat, lon ORDER BY obs_time)
            + INTERVAL 1 HOUR AS opens
    FROM $readings
    WHERE obs_time = date_trunc('hour', obs_time) AND speed * 1.944 >= 1
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY resolution, lat, lon ORDER BY obs_time) AS spell
    FROM strong
)
SELECT
    resolution, lat, lon,
    min(obs_time) AS start_time,
    max(obs_time) AS end_time,
    count(*) AS readings,
    max(speed) AS peak_speed,
    first(obs_time ORDER BY speed DESC, obs_time) AS peak_time
FROM numbered
GROUP BY resolution, lat, lon, spell
HAVING count(*) >= 3
