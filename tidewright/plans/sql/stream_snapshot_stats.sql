-- Keep a live board of rows, cells and speeds per tier and hour as observations arrive late or twice.
SELECT
    resolution,
    date_trunc('hour', obs_time) AS hour_start,
    count(*) AS total_rows,
    count(DISTINCT (lat, lon)) AS cells,
    avg(sqrt(u::DOUBLE * u + v::DOUBLE * v)) AS mean_speed,
    max(sqrt(u::DOUBLE * u + v::DOUBLE * v)) AS max_speed
FROM observations
GROUP BY ALL
