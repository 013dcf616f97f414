-- Turn the whole archive into readable readings: speed, direction, knots, compass point and ISO time.
SELECT
    resolution,
    strftime(obs_time, '%Y-%m-%dT%H:%M:%S+00:00') AS time_iso,
    shown_lat AS lat,
    shown_lon AS lon,
    u_ms, v_ms, speed_ms, direction_deg,
    speed_ms * 1.944 AS knots,
    least(knots / 3, 1) AS intensity,
    compass
FROM $shown_observations
JOIN $compass_points ON sector = floor(direction_deg / 22.5 + 0.5) % 16
