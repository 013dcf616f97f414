-- Each midnight reading with where its own tier carries it in 24 hours.
WITH seeds AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS seed,
        obs_time AS start_time,
        24 AS steps,
        resolution AS tier,
        1 AS sign,
        NULL::DOUBLE AS radius
    FROM $gridded_readings
    WHERE obs_time = date_trunc('day', obs_time)
)
SELECT
    s.resolution, start_time, s.lat, s.lon, grid_row, grid_col,
    t.lat AS end_lat,
    t.lon AS end_lon
FROM seeds s
JOIN $traced t USING (seed)
WHERE step = 24
