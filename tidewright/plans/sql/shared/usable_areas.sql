-- The area requests with usable edges and a well-formed time.
SELECT
    request_id, south, north, west, east, instant,
    coalesce(resolution, '2km') AS tier,
    received_at
FROM area_requests
JOIN $request_times ON text = time_text
WHERE isfinite(south) AND isfinite(north) AND isfinite(west) AND isfinite(east)
