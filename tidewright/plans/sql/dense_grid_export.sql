-- Export snapshots as dense blocks of their grid with gaps marked, stored by tier and day.
WITH slots AS (
    SELECT
        resolution, obs_time,
        floor(grid_row / 8)::INT AS block_row,
        floor(grid_col / 8)::INT AS block_col,
        8 * (grid_row - 8 * block_row) + grid_col - 8 * block_col AS slot,
        u, v,
        count(*) OVER (PARTITION BY resolution, obs_time, grid_row, grid_col) - 1 AS rivals
    FROM $gridded_readings
    QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, grid_row, grid_col ORDER BY u, v) = 1
),
blocks AS (
    SELECT *, unnest(range(64)) AS slot
    FROM (SELECT DISTINCT resolution, obs_time, block_row, block_col FROM slots)
)
SELECT
    resolution, obs_time, block_row, block_col,
    count(u)::INT AS filled,
    sum(rivals)::INT AS displaced,
    list(u ORDER BY slot) AS u_values,
    list(v ORDER BY slot) AS v_values
FROM blocks
LEFT JOIN slots USING (resolution, obs_time, block_row, block_col, slot)
GROUP BY ALL
