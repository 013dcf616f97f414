-- Fill the small holes in each snapshot from the surrounding cells, working inward.
-- `valued` holds everything that has a value after each pass.
WITH RECURSIVE measured AS MATERIALIZED $gridded_readings,
known AS MATERIALIZED (
    SELECT DISTINCT resolution, grid_row, grid_col
    FROM measured
),
valued AS (
    SELECT
        0 AS pass,
        resolution, obs_time, grid_row, grid_col,
        0 AS fill_round,
        u::DOUBLE AS u,
        v::DOUBLE AS v
    FROM measured
    UNION ALL (
        SELECT * REPLACE (pass + 1 AS pass)
        FROM valued
        WHERE pass < 3
        UNION ALL
        SELECT pass + 1, resolution, obs_time, grid_row, grid_col, pass + 1, avg(u), avg(v)
        FROM (
            SELECT
                pass, resolution, obs_time,
                grid_row + unnest([1, -1, 0, 0]) AS grid_row,
                grid_col + unnest([0, 0, 1, -1]) AS grid_col,
                u, v
            FROM valued
            WHERE pass < 3
        )
        SEMI JOIN known USING (resolution, grid_row, grid_col)
        ANTI JOIN valued USING (resolution, obs_time, grid_row, grid_col)
        GROUP BY pass, resolution, obs_time, grid_row, grid_col
        HAVING count(*) >= 2
    )
)
SELECT * EXCLUDE (pass)
FROM valued
WHERE pass = 3 AND fill_round > 0
