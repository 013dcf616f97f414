-- Find all buoys that met at sea, and measure hour by hour how fast they parted.
WITH paths AS MATERIALIZED (
    SELECT * FROM $buoy_tracks
),
separations AS MATERIALIZED (
    SELECT
        a.buoy_id AS one, b.buoy_id AS other, a.leg AS one_leg, b.leg AS other_leg, epoch(track_time) / 3600 AS hour,
        2 * 3440.065::DOUBLE * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) AS nm
    FROM paths a
    JOIN paths b USING (track_time)
    WHERE a.buoy_id < b.buoy_id
),
meetings AS (
    SELECT *
    FROM separations
    WHERE nm < 1
    QUALIFY row_number() OVER (PARTITION BY one, other ORDER BY hour) = 1
),
cases AS (
    SELECT one, other, (s.hour - m.hour)::INT AS lag_hours, s.nm, m.nm AS first_nm
    FROM meetings m
    JOIN separations s USING (one, other, one_leg, other_leg)
    WHERE lag_hours BETWEEN 0 AND 120
)
SELECT
    lag_hours,
    count(*) AS pairs,
    len(list_distinct(flatten(list([one, other])))) AS buoys,
    sqrt(avg(nm * nm)) AS rms_nm,
    median(nm) AS median_nm,
    max(nm) AS max_nm,
    avg(nm * nm - first_nm * first_nm) * 1852 * 1852 / nullif(4 * 3600 * lag_hours, 0) AS diffusivity
FROM cases
GROUP BY lag_hours
