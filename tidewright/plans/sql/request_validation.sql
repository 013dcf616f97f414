-- Check all four kinds of request, normalise their times to UTC, and quarantine the bad ones with a reason.
WITH times AS $request_times,
requests AS (
    SELECT
        'point' AS kind,
        request_id,
        isfinite(lat) AND isfinite(lon) AS usable,
        time_text AS start_text,
        time_text AS end_text,
        resolution,
        NULL::INT AS horizon
    FROM point_requests
    UNION ALL
    SELECT 'series', request_id, isfinite(lat) AND isfinite(lon), start_text, end_text, NULL, NULL
    FROM series_requests
    UNION ALL
    SELECT
        'area',
        request_id,
        isfinite(south) AND isfinite(north) AND isfinite(west) AND isfinite(east),
        time_text, time_text, resolution, NULL
    FROM area_requests
    UNION ALL
    SELECT
        'drift',
        request_id,
        isfinite(lat) AND isfinite(lon),
        time_text, time_text, NULL,
        coalesce(horizon_hours, 24)
    FROM drift_requests
),
judged AS (
    SELECT
        kind, request_id,
        s.instant AS asked_start,
        e.instant AS asked_end,
        horizon,
        CASE
            WHEN usable IS NOT true THEN 'bad_coordinates'
            WHEN horizon NOT BETWEEN 1 AND 120 THEN 'bad_horizon'
            WHEN s.instant IS NULL OR e.instant IS NULL THEN 'bad_time'
            WHEN e.instant > s.instant + INTERVAL 720 HOUR THEN 'range_too_long'
            WHEN resolution NOT IN (SELECT resolution FROM feed_catalog) THEN 'unknown_resolution'
        END AS reason
    FROM requests
    LEFT JOIN times s ON s.text = start_text
    LEFT JOIN times e ON e.text = end_text
)
SELECT
    kind, request_id, reason,
    CASE WHEN reason IS NULL THEN asked_start END AS start_time,
    CASE WHEN reason IS NULL THEN asked_end + to_hours(coalesce(horizon, 0)) END AS end_time
FROM judged
