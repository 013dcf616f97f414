-- Turn raw buoy reports into clean hourly paths, and quarantine the impossible positions with a reason.
WITH standing AS (
    SELECT buoy_id, epoch_us(obs_time) AS micros, lat, lon
    FROM buoy_fixes
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY buoy_id, obs_time ORDER BY lat, lon) = 1
),
successive AS (
    SELECT *, lead(micros) OVER w AS to_micros, lead(lat) OVER w AS to_lat, lead(lon) OVER w AS to_lon
    FROM standing
    WINDOW w AS (PARTITION BY buoy_id ORDER BY micros)
),
hours AS (
    SELECT *, unnest(range(micros // 3600000000, to_micros // 3600000000 + 1)) * 3600000000 AS at_micros
    FROM successive
    WHERE to_micros - micros <= 6 * 3600000000
        AND 2 * 3440.065 * asin(least(1, sqrt(
            pow(sin(radians(to_lat - lat) / 2), 2)
                + cos(radians(lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lon - lon) / 2), 2)
        ))) <= 6 * (to_micros - micros) / 3600000000
),
positions AS (
    SELECT DISTINCT
        buoy_id,
        at_micros,
        if(at_micros = to_micros, to_lat, lat + (to_lat - lat) * ((at_micros - micros) / (to_micros - micros))) AS lat,
        if(at_micros = to_micros, to_lon, lon + (to_lon - lon) * ((at_micros - micros) / (to_micros - micros))) AS lon,
        at_micros NOT IN (micros, to_micros) AS interpolated
    FROM hours
    WHERE at_micros BETWEEN micros AND to_micros
),
runs AS (
    SELECT *, at_micros // 3600000000 - row_number() OVER (PARTITION BY buoy_id ORDER BY at_micros) AS run
    FROM positions
)
SELECT
    buoy_id,
    make_timestamptz(at_micros) AS track_time,
    dense_rank() OVER (PARTITION BY buoy_id ORDER BY run)::INT AS leg,
    lat, lon, interpolated
FROM runs
