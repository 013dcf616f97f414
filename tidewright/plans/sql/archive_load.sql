-- Load the observations into an archive by tier and day, one row per reading, then replay the load.
SELECT
    resolution, obs_day,
    count(*) AS total_rows,
    count(DISTINCT obs_time) AS snapshots,
    min(obs_time) AS earliest,
    max(obs_time) AS latest,
    avg(u) AS mean_u,
    avg(v) AS mean_v
FROM $readings
GROUP BY ALL
