-- One row per reading: of its stored rows, the lowest u, then v.
SELECT *, sqrt(u::DOUBLE * u + v::DOUBLE * v) AS speed, obs_time::DATE AS obs_day
FROM observations
QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, lat, lon ORDER BY u, v) = 1
