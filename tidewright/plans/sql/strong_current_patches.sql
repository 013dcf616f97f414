-- Outline the connected patches of water running at one knot or more in every snapshot.
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY resolution, obs_time, grid_row, grid_col) AS node
    FROM $gridded_readings
    WHERE speed * 1.944 >= 1
),
links AS MATERIALIZED (
    SELECT DISTINCT a.node, b.node AS neighbour
    FROM (SELECT *, unnest([1, -1, 0, 0]) AS row_step, unnest([0, 0, 1, -1]) AS col_step FROM strong) a
    JOIN strong b
        ON a.resolution = b.resolution
        AND a.obs_time = b.obs_time
        AND a.grid_row + row_step = b.grid_row
        AND a.grid_col + col_step = b.grid_col
),
reached(origin, node) AS (
    SELECT node, node
    FROM strong
    WHERE node NOT IN (SELECT node FROM links WHERE neighbour < node)
    UNION
    SELECT origin, neighbour
    FROM reached
    JOIN links USING (node)
    WHERE neighbour > origin
)
SELECT
    resolution, obs_time,
    arg_min(grid_row, node) AS anchor_row,
    arg_min(grid_col, node) AS anchor_col,
    count(*) AS cells,
    min(lat) AS south,
    max(lat) AS north,
    min(lon) AS west,
    max(lon) AS east,
    avg(speed) AS mean_speed,
    max(speed) AS max_speed
FROM strong
JOIN (SELECT node, min(origin) AS patch FROM reached GROUP BY node) USING (node)
GROUP BY resolution, obs_time, patch
