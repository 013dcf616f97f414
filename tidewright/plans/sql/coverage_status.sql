-- Report each tier's earliest and latest time and its rows, and write that as one JSON status document.
SELECT
    resolution,
    min(obs_time) AS earliest,
    max(obs_time) AS latest,
    count(obs_time) AS total_rows,
    total_rows > 0 AS available,
    max(max(obs_time)) OVER () AS archive_latest
FROM feed_catalog
LEFT JOIN observations USING (resolution)
GROUP BY resolution
