-- Keep the archive and the log current as files land, late data included. Returns the rows added.
SELECT resolution, obs_time, lat, lon, u, v
FROM $good_lines
ANTI JOIN observations USING (resolution, obs_time, lat, lon)
QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, lat, lon ORDER BY landed_at, file_id, u, v) = 1
