-- Turn an uncertain last known position into an hourly search centre, radius and box.
WITH seeds AS MATERIALIZED (
    SELECT
        row_number() OVER () AS seed,
        request_id,
        lat + 0.01::DOUBLE * (member // 3 - 1) AS lat,
        lon + 0.01::DOUBLE * (member % 3 - 1) AS lon,
        start_time, steps,
        NULL::VARCHAR AS tier,
        1 AS sign,
        NULL::DOUBLE AS radius
    FROM (SELECT *, unnest(range(9)) AS member FROM $usable_drifts)
),
points AS (
    SELECT
        request_id, step, t.lat, t.lon,
        avg(t.lat) OVER cloud AS mid_lat,
        avg(t.lon) OVER cloud AS mid_lon
    FROM seeds
    JOIN $traced t USING (seed)
    WINDOW cloud AS (PARTITION BY request_id, step)
)
SELECT
    request_id, step,
    round(avg(lat), 5) AS centre_lat,
    round(avg(lon), 5) AS centre_lon,
    round(min(lat), 5) AS south,
    round(max(lat), 5) AS north,
    round(min(lon), 5) AS west,
    round(max(lon), 5) AS east,
    max(
        2 * 3440.065 * asin(
            sqrt(
                pow(sin(radians(lat - mid_lat) / 2), 2)
                    + cos(radians(mid_lat)) * cos(radians(lat)) * pow(sin(radians(lon - mid_lon) / 2), 2)
            )
        )
    ) AS radius_nm
FROM points
GROUP BY request_id, step
