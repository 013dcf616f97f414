-- Find for every hour's flow in every area the three earlier hours that looked most alike.
WITH cells AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY resolution, tile_row, tile_col, obs_time) AS field_cells
    FROM (
        SELECT
            *, epoch_us(obs_time) AS micros,
            floor(lat::DOUBLE * 4)::INT AS tile_row, floor(lon::DOUBLE * 4)::INT AS tile_col
        FROM $readings
        WHERE micros % 3600000000 = 0
    )
),
pairs AS (
    SELECT
        a.resolution, a.tile_row, a.tile_col, a.obs_time, a.field_cells, b.obs_time AS analogue_time,
        count(*) AS common_cells,
        round(sqrt(avg(pow(a.u::DOUBLE - b.u, 2) + pow(a.v::DOUBLE - b.v, 2))), 6) AS rms_diff
    FROM cells a
    JOIN cells b ON a.resolution = b.resolution AND a.lat = b.lat AND a.lon = b.lon
    WHERE b.micros <= a.micros - 48 * 3600000000
    GROUP BY ALL
)
SELECT
    resolution, tile_row, tile_col, obs_time,
    (row_number() OVER field)::INT AS place,
    analogue_time, common_cells, rms_diff
FROM pairs
WHERE 2 * common_cells >= field_cells
WINDOW field AS (PARTITION BY resolution, tile_row, tile_col, obs_time ORDER BY rms_diff, analogue_time)
QUALIFY place <= 3
