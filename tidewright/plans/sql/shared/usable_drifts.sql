-- The drift requests that can be traced.
SELECT request_id, lat, lon, instant AS start_time, coalesce(horizon_hours, 24) AS steps, resolution
FROM drift_requests
JOIN $request_times ON text = time_text
WHERE isfinite(lat) AND isfinite(lon) AND coalesce(horizon_hours, 24) BETWEEN 1 AND 120
