-- Trace requests in the one tier they name, and measure how far that moves the end from the automatic choice.
WITH seeds AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS seed,
        if(forced, resolution, NULL) AS tier,
        1 AS sign,
        NULL::DOUBLE AS radius
    FROM (SELECT *, unnest([true, false]) AS forced FROM $usable_drifts)
    WHERE resolution IN (SELECT resolution FROM feed_catalog)
),
ends AS MATERIALIZED (
    SELECT
        request_id, s.resolution, forced,
        round(arg_max(t.lat, step), 5) AS lat,
        round(arg_max(t.lon, step), 5) AS lon,
        count(*) FILTER (no_data)::INT AS gap_steps
    FROM seeds s
    JOIN $traced t USING (seed)
    GROUP BY ALL
)
SELECT
    request_id, f.resolution,
    f.lat AS end_lat,
    f.lon AS end_lon,
    a.lat AS auto_lat,
    a.lon AS auto_lon,
    f.gap_steps,
    round(
        2 * 3440.065 * asin(
            sqrt(
                pow(sin(radians(a.lat - f.lat) / 2), 2)
                    + cos(radians(f.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - f.lon) / 2), 2)
            )
        ),
        1
    ) AS separation_nm
FROM ends f
JOIN ends a USING (request_id)
WHERE f.forced AND NOT a.forced
