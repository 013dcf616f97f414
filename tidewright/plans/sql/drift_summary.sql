-- Say where each object ends up, its net drift in nautical miles, and whether to warn about missing data.
SELECT
    request_id,
    min(step_time) AS start_time,
    max(step) AS horizon_hours,
    arg_min(lat, step) AS start_lat,
    arg_min(lon, step) AS start_lon,
    arg_max(lat, step) AS end_lat,
    arg_max(lon, step) AS end_lon,
    round(
        2 * 3440.065 * asin(
            sqrt(
                pow(sin(radians(end_lat - start_lat) / 2), 2)
                + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - start_lon) / 2), 2)
            )
        ),
        1
    ) AS net_drift_nm,
    count(*) FILTER (no_data)::INT AS gap_steps,
    bool_or(no_data AND step = 1) AS warned
FROM $drift_tracks
GROUP BY request_id
