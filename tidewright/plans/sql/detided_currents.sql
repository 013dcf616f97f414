-- Remove the tide from every cell's series with a centred 25-hour mean.
SELECT
    resolution, lat, lon, obs_time,
    (count(*) OVER tide)::INT AS window_readings,
    if(window_readings >= 20, avg(u) OVER tide, NULL) AS slow_u,
    if(window_readings >= 20, avg(v) OVER tide, NULL) AS slow_v
FROM $readings
WHERE obs_time = date_trunc('hour', obs_time)
WINDOW tide AS (
    PARTITION BY resolution, lat, lon ORDER BY epoch(obs_time) RANGE BETWEEN 43200 PRECEDING AND 43200 FOLLOWING
)
