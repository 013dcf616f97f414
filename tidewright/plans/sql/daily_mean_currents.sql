-- Give the daily mean current, peak speed and steadiness of every cell.
SELECT
    resolution, lat, lon, obs_day,
    count(*) AS readings,
    avg(u) AS mean_u,
    avg(v) AS mean_v,
    avg(speed) AS mean_speed,
    max(speed) AS max_speed,
    sqrt(mean_u * mean_u + mean_v * mean_v) / nullif(mean_speed, 0) AS steadiness
FROM $readings
GROUP BY resolution, lat, lon, obs_day
