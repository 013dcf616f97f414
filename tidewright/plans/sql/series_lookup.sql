-- Answer every series request with the nearest reading in each hour of its range, all from one tier.
WITH tiers AS (
    SELECT s.* EXCLUDE (tier), arg_min(resolution, res_rank) AS tier
    FROM $usable_series s
    JOIN (SELECT DISTINCT resolution, obs_time FROM observations) ON obs_time BETWEEN start_time AND end_time
    JOIN feed_catalog USING (resolution)
    WHERE s.tier IS NULL OR s.tier = resolution
    GROUP BY ALL
),
nearest AS (
    SELECT
        request_id,
        date_trunc('hour', obs_time) AS hour_start,
        resolution, obs_time, lat, lon, u, v
    FROM tiers
    JOIN observations ON resolution = tier AND obs_time BETWEEN start_time AND end_time
    QUALIFY row_number() OVER (
        PARTITION BY request_id, hour_start
        ORDER BY (lat - at_lat) * (lat - at_lat) + (lon - at_lon) * (lon - at_lon), obs_time, lat, lon, u, v
    ) = 1
)
SELECT
    request_id, hour_start,
    (row_number() OVER (PARTITION BY request_id ORDER BY hour_start))::INT AS seq,
    obs_time,
    shown_lat AS lat,
    shown_lon AS lon,
    u_ms, v_ms, speed_ms, direction_deg, resolution
FROM nearest
JOIN (SELECT DISTINCT * FROM $shown_observations) USING (resolution, obs_time, lat, lon, u, v)
