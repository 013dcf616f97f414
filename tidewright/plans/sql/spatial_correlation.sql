-- Measure per tier how the likeness of currents fades with distance and direction.
WITH nodes AS (
    SELECT *
    FROM $gridded_readings
    QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, grid_row, grid_col ORDER BY u, v) = 1
),
anomalies AS MATERIALIZED (
    SELECT resolution, obs_time, grid_row, grid_col, u - avg(u) OVER place AS u, v - avg(v) OVER place AS v
    FROM nodes
    WINDOW place AS (PARTITION BY resolution, grid_row, grid_col)
    QUALIFY count(*) OVER place >= 24
)
SELECT
    resolution, b.grid_row - a.grid_row AS row_lag, b.grid_col - a.grid_col AS col_lag,
    count(*) AS pairs,
    sum(a.u * b.u) / nullif(sqrt(sum(a.u * a.u) * sum(b.u * b.u)), 0) AS corr_u,
    sum(a.v * b.v) / nullif(sqrt(sum(a.v * a.v) * sum(b.v * b.v)), 0) AS corr_v,
    avg(pow(a.u - b.u, 2) + pow(a.v - b.v, 2)) / 2 AS semivariance
FROM anomalies a
JOIN anomalies b USING (resolution, obs_time)
WHERE row_lag BETWEEN 0 AND 12 AND col_lag BETWEEN if(row_lag = 0, 1, -12) AND 12
GROUP BY ALL
