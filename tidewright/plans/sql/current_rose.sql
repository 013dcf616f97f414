-- Count per tier and area how often the water flows toward each compass point, by speed class.
WITH petals AS (
    SELECT
        resolution,
        floor(lat::DOUBLE * 4)::INT AS tile_row,
        floor(lon::DOUBLE * 4)::INT AS tile_col,
        compass,
        least(floor(speed * 1.944 * 2), 6)::INT AS speed_class,
        count(*) AS readings
    FROM $readings
    JOIN $compass_points ON sector = floor((degrees(atan2(u + 0.0, v + 0.0)) + 360) % 360 / 22.5 + 0.5) % 16
    GROUP BY ALL
)
SELECT *, readings / sum(readings) OVER (PARTITION BY resolution, tile_row, tile_col) AS share
FROM petals
