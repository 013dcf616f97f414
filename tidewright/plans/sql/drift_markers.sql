-- Label every track point with its progress, time, speed in knots and compass heading.
SELECT
    request_id, step,
    step / max(step) OVER track AS progress,
    step = 0 AS is_first,
    step = max(step) OVER track AS is_last,
    if(step = 0, 'Incident', '+' || step || 'h') AS label,
    strftime(step_time, '%Y-%m-%d %H:%M UTC') AS time_label,
    if(no_data, NULL, round(speed_ms * 1.944, 2)) AS knots,
    if(no_data, NULL, coalesce(compass, '—')) AS compass
FROM $drift_tracks
LEFT JOIN $compass_points ON sector = floor(direction_deg / 22.5 + 0.5) % 16
WINDOW track AS (PARTITION BY request_id)
