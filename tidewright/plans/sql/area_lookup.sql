-- Answer every area request with its tier's readings inside the box, at most 10,000 each.
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY obs_time, m.lat, m.lon, u, v))::INT AS seq,
    obs_time,
    shown_lat AS lat,
    shown_lon AS lon,
    u_ms, v_ms, speed_ms, direction_deg, resolution
FROM $area_matches m
QUALIFY seq <= 10000
