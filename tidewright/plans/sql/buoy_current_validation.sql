-- Check the archived currents against the velocities of the buoys that passed through, per tier and area.
WITH paths AS MATERIALIZED $buoy_tracks,
moving AS (
    SELECT
        p.*,
        (a.lon - b.lon) * 111000 * cos(radians(p.lat)) / 7200 AS buoy_u,
        (a.lat - b.lat) * 111000 / 7200 AS buoy_v
    FROM paths p
    JOIN paths b ON b.buoy_id = p.buoy_id AND b.track_time = p.track_time - INTERVAL 1 HOUR
    JOIN paths a ON a.buoy_id = p.buoy_id AND a.track_time = p.track_time + INTERVAL 1 HOUR
),
pairs AS (
    SELECT
        buoy_id, buoy_u, buoy_v, resolution, o.lat, o.lon,
        o.u::DOUBLE AS u,
        o.v::DOUBLE AS v,
        sqrt((o.lat - m.lat) * (o.lat - m.lat) + (o.lon - m.lon) * (o.lon - m.lon)) AS distance
    FROM moving m
    JOIN observations o ON o.obs_time = m.track_time
    JOIN feed_catalog USING (resolution)
    WHERE distance < lat_step
    QUALIFY row_number() OVER (
        PARTITION BY buoy_id, track_time, resolution ORDER BY distance, o.lat, o.lon, o.u, o.v
    ) = 1
)
SELECT
    resolution,
    floor(lat::DOUBLE * 4)::INT AS tile_row,
    floor(lon::DOUBLE * 4)::INT AS tile_col,
    count(*) AS pairs,
    count(DISTINCT buoy_id) AS buoys,
    avg(u - buoy_u) AS bias_u,
    avg(v - buoy_v) AS bias_v,
    sqrt(avg(pow(u - buoy_u, 2) + pow(v - buoy_v, 2))) AS rms_diff,
    sqrt(pow(sum(u * buoy_u + v * buoy_v), 2) + pow(sum(v * buoy_u - u * buoy_v), 2))
        / nullif(sqrt(sum(u * u + v * v) * sum(buoy_u * buoy_u + buoy_v * buoy_v)), 0) AS correlation
FROM pairs
GROUP BY ALL
