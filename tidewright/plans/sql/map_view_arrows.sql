-- Fill every map view with its current arrows.
WITH views AS (
    SELECT
        view_id,
        coalesce(resolution, '2km') AS tier,
        (
            SELECT date_trunc('hour', max(obs_time))
            FROM observations
        ) - to_hours(23 - coalesce(slider, 23)) AS instant,
        round(south - 0.5, 3) AS south,
        round(north + 0.5, 3) AS north,
        round(west - 0.5, 3) AS west,
        round(east + 0.5, 3) AS east
    FROM map_views
    WHERE isfinite(south)
        AND isfinite(north)
        AND isfinite(west)
        AND isfinite(east)
        AND coalesce(slider, 23) BETWEEN 0 AND 23
)
SELECT
    view_id,
    (row_number() OVER (PARTITION BY view_id ORDER BY obs_time, lat, lon, u, v))::INT AS seq,
    obs_time, lat, lon, direction_deg,
    speed_ms * 1.944 AS knots,
    least(knots / 3, 1) AS intensity
FROM views
JOIN $shown_observations
    ON resolution = tier
    AND obs_time BETWEEN instant - INTERVAL 30 MINUTE AND instant + INTERVAL 30 MINUTE
    AND lat::DOUBLE BETWEEN south AND north
    AND lon::DOUBLE BETWEEN west AND east
QUALIFY seq <= 10000
