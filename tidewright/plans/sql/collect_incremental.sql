-- Run the hourly collector: resume each dataset from its mark, append its new readings and log each chunk.
SELECT resolution, obs_time, lat, lon, u, v
FROM $due_lines
ANTI JOIN observations USING (resolution, obs_time, lat, lon)
QUALIFY row_number() OVER (PARTITION BY resolution, obs_time, lat, lon ORDER BY u, v) = 1
