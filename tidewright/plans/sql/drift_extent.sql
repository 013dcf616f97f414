-- Give each track's ordered path and the padded box that a map needs to show it.
SELECT
    request_id,
    min(lat) - 0.15 * (max(lat) - min(lat)) AS south,
    max(lat) + 0.15 * (max(lat) - min(lat)) AS north,
    min(lon) - 0.15 * (max(lon) - min(lon)) AS west,
    max(lon) + 0.15 * (max(lon) - min(lon)) AS east,
    list(lat ORDER BY step) AS path_lat,
    list(lon ORDER BY step) AS path_lon
FROM $drift_tracks
GROUP BY request_id
