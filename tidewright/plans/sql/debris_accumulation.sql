-- Carry evenly spread floating matter through a month of typical drift, following each tile's own unit separately.
WITH RECURSIVE trips AS MATERIALIZED (
    SELECT * FROM $drift_connectivity
),
tiles AS MATERIALIZED (
    SELECT resolution, tile_row, tile_col, bool_or(covered) AS covered
    FROM (
        SELECT resolution, from_row AS tile_row, from_col AS tile_col, true AS covered FROM trips
        UNION ALL
        SELECT resolution, to_row, to_col, false FROM trips
    )
    GROUP BY ALL
),
matter(resolution, day_no, home_row, home_col, tile_row, tile_col, amount) AS (
    SELECT resolution, 0, tile_row, tile_col, tile_row, tile_col, 1::DOUBLE
    FROM tiles
    WHERE covered
    UNION ALL
    SELECT
        m.resolution, day_no + 1, home_row, home_col, coalesce(to_row, tile_row), coalesce(to_col, tile_col),
        sum(amount * coalesce(share, 1))
    FROM matter m
    LEFT JOIN trips t ON t.resolution = m.resolution AND from_row = tile_row AND from_col = tile_col
    WHERE day_no < 30
    GROUP BY ALL
),
held AS (
    SELECT resolution, day_no, tile_row, tile_col, sum(amount) AS amount
    FROM matter
    GROUP BY ALL
),
kept AS (
    SELECT resolution, day_no, home_row AS tile_row, home_col AS tile_col, sum(if(covered, amount, 0)) AS retained
    FROM matter
    JOIN tiles USING (resolution, tile_row, tile_col)
    GROUP BY resolution, day_no, home_row, home_col
)
SELECT resolution, day_no, tile_row, tile_col, covered, coalesce(amount, 0) AS amount, retained
FROM (SELECT *, unnest(range(1, 31))::INT AS day_no FROM tiles)
LEFT JOIN held USING (resolution, day_no, tile_row, tile_col)
LEFT JOIN kept USING (resolution, day_no, tile_row, tile_col)
