-- Answer every point request with the nearest reading of the finest tier available, or say why not.
SELECT
    request_id,
    coalesce(reason, if(obs_time IS NULL, 'no_data', 'ok')) AS status,
    obs_time,
    shown_lat AS lat,
    shown_lon AS lon,
    u_ms, v_ms, speed_ms, direction_deg, resolution
FROM $request_validation
LEFT JOIN $point_winners USING (request_id)
WHERE kind = 'point'
