-- Map per sea tile how many drifting objects reach it, how soon and for how long.
SELECT
    floor(lat * 16)::BIGINT AS tile_row,
    floor(lon * 16)::BIGINT AS tile_col,
    count(*) AS track_points,
    count(DISTINCT request_id) AS tracks,
    count(*) FILTER (no_data) AS gap_points,
    min(step) AS soonest_step,
    min(step_time) AS first_time,
    max(step_time) AS last_time
FROM $drift_tracks
GROUP BY ALL
