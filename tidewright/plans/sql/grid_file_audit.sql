-- Show how much usable and how much new data each landed file brought, exposing failed and repeated deliveries.
WITH good AS (
    SELECT
        file_id, line_no, obs_time,
        row_number() OVER (PARTITION BY file_id, obs_time, lat, lon) = 1 AS first_in_file,
        row_number() OVER (PARTITION BY dataset, obs_time, lat, lon ORDER BY landed_at, file_id) = 1 AS first_ever
    FROM $good_lines
)
SELECT
    file_id, dataset, landed_at,
    count(*) AS total_lines,
    count(obs_time) AS good_lines,
    min(obs_time) AS first_time,
    max(obs_time) AS last_time,
    count(*) FILTER (first_in_file) AS readings,
    count(*) FILTER (first_ever) AS new_readings
FROM grid_lines
LEFT JOIN good USING (file_id, line_no)
GROUP BY ALL
