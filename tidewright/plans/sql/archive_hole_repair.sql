-- Fill the snapshots that the collector skipped from late files, leaving stored rows and marks alone.
SELECT resolution, obs_time, lat, lon, u, v
FROM $good_lines
JOIN $marks USING (dataset)
JOIN (SELECT resolution, min(obs_time) AS earliest FROM observations GROUP BY resolution) USING (resolution)
ANTI JOIN observations USING (resolution, obs_time)
WHERE obs_time < mark AND obs_time > earliest
QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, lat, lon ORDER BY u, v) = 1
