-- Compute where floating matter gathers and where the water turns, in every snapshot.
WITH cells AS MATERIALIZED (
    SELECT *, 2 * lon_step * 111000 * cos(radians(lat)) AS dx, 2 * lat_step * 111000 AS dy
    FROM $gridded_readings
),
neighbours AS MATERIALIZED (
    SELECT *
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, grid_row, grid_col ORDER BY u, v) = 1
)
SELECT
    c.resolution, c.obs_time, c.lat, c.lon,
    86400 * ((e.u::DOUBLE - w.u) / c.dx + (n.v::DOUBLE - s.v) / c.dy) AS divergence,
    86400 * ((e.v::DOUBLE - w.v) / c.dx - (n.u::DOUBLE - s.u) / c.dy) AS vorticity
FROM cells c
JOIN neighbours e
    ON (e.resolution, e.obs_time, e.grid_row, e.grid_col) = (c.resolution, c.obs_time, c.grid_row, c.grid_col + 1)
JOIN neighbours w
    ON (w.resolution, w.obs_time, w.grid_row, w.grid_col) = (c.resolution, c.obs_time, c.grid_row, c.grid_col - 1)
JOIN neighbours n
    ON (n.resolution, n.obs_time, n.grid_row, n.grid_col) = (c.resolution, c.obs_time, c.grid_row + 1, c.grid_col)
JOIN neighbours s
    ON (s.resolution, s.obs_time, s.grid_row, s.grid_col) = (c.resolution, c.obs_time, c.grid_row - 1, c.grid_col)
