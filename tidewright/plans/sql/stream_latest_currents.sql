-- Maintain the table of present conditions, the newest reading of every cell, as lines arrive in any order.
SELECT resolution, lat, lon, obs_time, u, v, file_id
FROM $good_lines
QUALIFY row_number() OVER (
    PARTITION BY resolution, lat, lon ORDER BY obs_time DESC, landed_at DESC, file_id DESC, line_no DESC
) = 1
