-- Show where replayed loads have repeated readings, and whether the copies disagree.
WITH repeats AS (
    SELECT
        resolution, obs_time,
        count(*) AS copies,
        count(DISTINCT (u, v)) AS variants,
        greatest(max(u)::DOUBLE - min(u), max(v)::DOUBLE - min(v)) AS spread
    FROM observations
    GROUP BY resolution, obs_time, lat, lon
)
SELECT
    resolution, obs_time,
    sum(copies)::BIGINT AS total_rows,
    count(*) AS readings,
    count(*) FILTER (copies > 1) AS repeated_readings,
    count(*) FILTER (variants > 1) AS conflicting_readings,
    max(copies) AS max_copies,
    max(spread) AS max_spread
FROM repeats
GROUP BY ALL
HAVING max(copies) > 1
