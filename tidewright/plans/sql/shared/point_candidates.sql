-- Every usable point request with every stored row within an hour of it, of any tier.
WITH points AS MATERIALIZED (
    SELECT *, instant - INTERVAL 60 MINUTE AS earliest, instant + INTERVAL 60 MINUTE AS latest
    FROM $usable_points
),
ranked AS MATERIALIZED (
    SELECT o.*, res_rank
    FROM $shown_observations o
    JOIN feed_catalog USING (resolution)
)
SELECT
    *,
    abs(epoch_us(obs_time) - epoch_us(instant)) AS gap,
    sqrt((lat - at_lat) * (lat - at_lat) + (lon - at_lon) * (lon - at_lon)) AS distance_deg
FROM points
JOIN ranked ON obs_time BETWEEN earliest AND latest
