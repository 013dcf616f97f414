-- The point requests with usable coordinates and a well-formed time.
SELECT request_id, lat AS at_lat, lon AS at_lon, instant, resolution AS tier
FROM point_requests
JOIN $request_times ON text = time_text
WHERE isfinite(lat) AND isfinite(lon)
