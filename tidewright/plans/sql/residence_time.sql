-- Map how long water stays near where it was at midnight, which shows where a spill would linger.
WITH seeds AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS seed,
        obs_time AS start_time,
        24 AS steps,
        resolution AS tier,
        1 AS sign,
        NULL::DOUBLE AS radius
    FROM $readings
    WHERE obs_time = date_trunc('day', obs_time)
),
points AS (
    SELECT
        seed, s.resolution, s.lat, s.lon, step, no_data,
        pow(sin(radians(t.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - s.lon) / 2), 2) AS haversine
    FROM seeds s
    JOIN $traced t USING (seed)
),
objects AS MATERIALIZED (
    SELECT
        seed, resolution,
        floor(lat::DOUBLE * 16)::BIGINT AS tile_row,
        floor(lon::DOUBLE * 16)::BIGINT AS tile_col,
        coalesce(min(step) FILTER (2 * 3440.065 * asin(sqrt(haversine)) > 3), 25) AS first_away,
        coalesce(min(step) FILTER (no_data), 25) AS first_gap
    FROM points
    GROUP BY ALL
),
hazards AS (
    SELECT resolution, tile_row, tile_col, step, avg((first_away = step)::INT) AS hazard
    FROM (SELECT *, unnest(range(1, 25)) AS step FROM objects)
    WHERE step <= first_away AND step < first_gap
    GROUP BY ALL
),
survival AS (
    SELECT resolution, tile_row, tile_col, product(1 - hazard) AS retained_share
    FROM hazards
    GROUP BY ALL
    HAVING max(step) = 24 OR max(hazard) = 1
)
SELECT
    resolution, tile_row, tile_col,
    count(*) AS objects,
    count(*) FILTER (first_away < first_gap) AS flushed,
    count(*) FILTER (first_gap < first_away) AS censored,
    retained_share,
    avg(first_away) FILTER (first_away < first_gap) AS mean_flush_hours
FROM objects
LEFT JOIN survival USING (resolution, tile_row, tile_col)
GROUP BY ALL
