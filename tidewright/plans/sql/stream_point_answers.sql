-- Answer point requests continuously as they arrive, each exactly once.
SELECT
    request_id, received_at,
    obs_time IS NOT NULL AS answered,
    w.resolution, obs_time, w.lat, w.lon, u, v
FROM point_requests
LEFT JOIN $point_winners w USING (request_id)
