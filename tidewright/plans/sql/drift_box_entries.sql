-- Find which objects are inside which requested areas during the following day, and when they get there.
SELECT
    t.request_id AS drift_id,
    a.request_id AS area_id,
    min(step) AS first_step,
    min(step_time) AS first_time,
    max(step) AS last_step,
    count(*) AS points_inside
FROM $drift_tracks t
JOIN $usable_areas a
    ON step_time BETWEEN instant AND instant + INTERVAL 24 HOUR
    AND lat BETWEEN south AND north
    AND lon BETWEEN west AND east
GROUP BY ALL
