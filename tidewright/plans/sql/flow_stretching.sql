-- Map for each day how strongly the flow pulls neighbouring water apart, which marks barriers to drift.
WITH releases AS MATERIALIZED $daily_releases,
neighbours AS MATERIALIZED (
    SELECT *
    FROM releases
    QUALIFY row_number() OVER (PARTITION BY resolution, start_time, grid_row, grid_col ORDER BY lat, lon) = 1
),
matrices AS (
    SELECT
        o.resolution, o.start_time, o.lat, o.lon,
        cos(radians(o.lat)) AS narrowing,
        (e.end_lon - w.end_lon) / (e.lon::DOUBLE - w.lon) AS a,
        (e.end_lat - w.end_lat) / ((e.lon::DOUBLE - w.lon) * narrowing) AS c,
        (n.end_lon - s.end_lon) * narrowing / (n.lat::DOUBLE - s.lat) AS b,
        (n.end_lat - s.end_lat) / (n.lat::DOUBLE - s.lat) AS d
    FROM releases o
    JOIN neighbours e
        ON (e.resolution, e.start_time, e.grid_row, e.grid_col)
            = (o.resolution, o.start_time, o.grid_row, o.grid_col + 1)
    JOIN neighbours w
        ON (w.resolution, w.start_time, w.grid_row, w.grid_col)
            = (o.resolution, o.start_time, o.grid_row, o.grid_col - 1)
    JOIN neighbours n
        ON (n.resolution, n.start_time, n.grid_row, n.grid_col)
            = (o.resolution, o.start_time, o.grid_row + 1, o.grid_col)
    JOIN neighbours s
        ON (s.resolution, s.start_time, s.grid_row, s.grid_col)
            = (o.resolution, o.start_time, o.grid_row - 1, o.grid_col)
)
SELECT
    resolution, start_time, lat, lon,
    sqrt(
        (a * a + c * c + b * b + d * d) / 2
            + sqrt(pow((a * a + c * c - b * b - d * d) / 2, 2) + pow(a * b + c * d, 2))
    ) AS stretch
FROM matrices
