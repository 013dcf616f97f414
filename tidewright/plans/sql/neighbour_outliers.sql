-- Find readings that disagree with the cells around them, a check that needs no later hour.
WITH cells AS MATERIALIZED $gridded_readings,
positions AS (
    SELECT *
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, grid_row, grid_col ORDER BY u, v) = 1
),
shifted AS (
    SELECT
        resolution, obs_time,
        grid_row + unnest([1, -1, 0, 0]) AS grid_row,
        grid_col + unnest([0, 0, 1, -1]) AS grid_col,
        u, v
    FROM positions
),
expected AS (
    SELECT
        resolution, obs_time, grid_row, grid_col,
        median(u::DOUBLE) AS expected_u,
        median(v::DOUBLE) AS expected_v
    FROM shifted
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT
    resolution, obs_time, lat, lon, u, v,
    sqrt(pow(u - expected_u, 2) + pow(v - expected_v, 2)) AS jump_ms,
    expected_u, expected_v
FROM cells
JOIN expected USING (resolution, obs_time, grid_row, grid_col)
WHERE jump_ms > 0.6::DOUBLE
