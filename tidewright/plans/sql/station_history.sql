-- Give the whole hourly record at one station, per tier, without the 30-day limit of a series request.
SELECT
    resolution,
    date_trunc('hour', obs_time) AS hour_start,
    obs_time, lat, lon, u, v,
    sqrt(pow(lat - 35.8137::DOUBLE, 2) + pow(lon + 154.1861::DOUBLE, 2)) AS distance_deg
FROM observations
QUALIFY row_number() OVER (PARTITION BY resolution, hour_start ORDER BY distance_deg, obs_time, lat, lon, u, v) = 1
