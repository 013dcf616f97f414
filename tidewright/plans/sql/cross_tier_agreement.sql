-- Regrid each finer tier onto each coarser one, and measure per day how well they agree.
WITH cells AS MATERIALIZED $gridded_readings,
regridded AS (
    SELECT
        f.resolution AS fine_resolution,
        c.resolution, obs_time,
        round((lat - c.south) / c.lat_step)::INT AS grid_row,
        round((lon - c.west) / c.lon_step)::INT AS grid_col,
        avg(u) AS fine_u,
        avg(v) AS fine_v
    FROM cells f
    JOIN feed_catalog c ON c.res_rank > f.res_rank
    GROUP BY ALL
)
SELECT
    fine_resolution,
    resolution AS coarse_resolution,
    obs_day,
    count(*) AS pairs,
    avg(fine_u - u) AS bias_u,
    avg(fine_v - v) AS bias_v,
    sqrt(avg(pow(fine_u - u, 2) + pow(fine_v - v, 2))) AS rms_diff
FROM regridded
JOIN cells USING (resolution, obs_time, grid_row, grid_col)
GROUP BY ALL
