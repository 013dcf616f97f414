-- The series requests with usable coordinates, well-formed times and a range of at most 720 hours.
WITH times AS $request_times
SELECT
    request_id,
    lat AS at_lat,
    lon AS at_lon,
    s.instant AS start_time,
    e.instant AS end_time,
    resolution AS tier
FROM series_requests
JOIN times s ON s.text = start_text
JOIN times e ON e.text = end_text
WHERE isfinite(lat) AND isfinite(lon) AND e.instant <= s.instant + INTERVAL 720 HOUR
