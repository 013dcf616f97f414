-- Find the runs of missing hours inside each tier's record, which the staleness check cannot see.
WITH hours AS (
    SELECT DISTINCT resolution, date_trunc('hour', obs_time) AS hour_start
    FROM observations
),
holes AS (
    SELECT
        resolution,
        lag(hour_start) OVER (PARTITION BY resolution ORDER BY hour_start) + INTERVAL 1 HOUR AS hole_start,
        hour_start - INTERVAL 1 HOUR AS hole_end
    FROM hours
)
SELECT
    *,
    date_diff('hour', hole_start, hole_end) + 1 AS missing_hours,
    (SELECT count(DISTINCT hour_start) FROM hours WHERE hour_start BETWEEN hole_start AND hole_end) AS covered_hours
FROM holes
WHERE hole_start <= hole_end
