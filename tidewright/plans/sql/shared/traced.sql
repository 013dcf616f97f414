-- Every step of every row of the enclosing `seeds`: seed, lat, lon, start_time, steps, tier, sign and radius.
WITH RECURSIVE field AS MATERIALIZED (
    SELECT
        o.*, res_rank,
        epoch_us(obs_time) AS micros,
        epoch_us(obs_time) // 3600000000 + unnest([-1, 0, 1]) AS near_hour
    FROM observations o
    JOIN feed_catalog USING (resolution)
),
walk AS (
    SELECT
        seed, steps, tier, sign, radius,
        0 AS step,
        epoch_us(start_time) AS micros,
        lat::DOUBLE AS lat,
        lon::DOUBLE AS lon,
        NULL::DOUBLE AS u,
        NULL::DOUBLE AS v,
        NULL::VARCHAR AS resolution
    FROM seeds
    UNION ALL
    SELECT
        seed, steps, tier, sign, radius,
        step + 1,
        micros + sign * 3600000000,
        lat + sign * v * 3600 / 111000,
        lon + sign * u * 3600 / (111000 * cos(radians(lat))),
        u, v, resolution
    FROM (
        SELECT
            * REPLACE (coalesce(u::VARCHAR::DOUBLE, 0) AS u, coalesce(v::VARCHAR::DOUBLE, 0) AS v)
        FROM (
            SELECT
                w.* EXCLUDE (u, v, resolution),
                sqrt((f.lat - w.lat) * (f.lat - w.lat) + (f.lon - w.lon) * (f.lon - w.lon)) AS distance,
                coalesce(
                    abs(f.micros - w.micros) <= 35 * 60000000::BIGINT
                        AND (tier IS NULL OR tier = f.resolution)
                        AND (radius IS NULL OR distance < radius),
                    false
                ) AS eligible,
                if(eligible, f.u, NULL) AS u,
                if(eligible, f.v, NULL) AS v,
                if(eligible, f.resolution, NULL) AS resolution
            FROM walk w
            LEFT JOIN field f ON near_hour = w.micros // 3600000000 AND coalesce(tier, f.resolution) = f.resolution
            WHERE step < steps
            QUALIFY row_number() OVER (
                PARTITION BY seed
                ORDER BY eligible DESC, res_rank, distance, abs(f.micros - w.micros),
                    f.micros, f.lat, f.lon, f.u, f.v
            ) = 1
        )
    )
)
SELECT
    seed, steps, step,
    make_timestamptz(micros) AS step_time,
    lat, lon, u, v, resolution,
    step > 0 AND resolution IS NULL AS no_data
FROM walk
