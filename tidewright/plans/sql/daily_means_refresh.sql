-- Store the daily cell means, then bring them up to date with the landed files, touching only the days affected.
WITH together AS (
    SELECT *, false AS is_new
    FROM observations
    UNION ALL
    SELECT resolution, obs_time, lat, lon, u, v, true
    FROM $good_lines
),
resolved AS (
    SELECT *
    FROM together
    QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, lat, lon ORDER BY is_new, u, v) = 1
)
SELECT
    resolution, lat, lon,
    obs_time::DATE AS obs_day,
    count(*) AS readings,
    count(*) FILTER (is_new) AS new_readings,
    avg(u) AS mean_u,
    avg(v) AS mean_v
FROM resolved
GROUP BY ALL
HAVING new_readings > 0
