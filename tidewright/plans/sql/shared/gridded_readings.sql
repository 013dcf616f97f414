-- The readings with their place on their tier's grid.
SELECT
    r.*, res_rank, lat_step, lon_step,
    round((lat - south) / lat_step)::INT AS grid_row,
    round((lon - west) / lon_step)::INT AS grid_col
FROM $readings r
JOIN feed_catalog USING (resolution)
