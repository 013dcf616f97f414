-- Flag the landed rows that the collector would never load, set them aside, and show which the archive lacks.
SELECT
    file_id, line_no, dataset, obs_time,
    coalesce(obs_time < mark + INTERVAL 1 HOUR, false) AS is_late,
    r.u IS NOT NULL AS is_archived
FROM $good_lines
LEFT JOIN $marks USING (dataset)
LEFT JOIN $readings r USING (resolution, obs_time, lat, lon)
