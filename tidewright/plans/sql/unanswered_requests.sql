-- List the valid point, series and area requests that the archive has no data for, with the cause.
WITH requests AS (
    SELECT
        'point' AS kind,
        request_id, tier,
        instant - INTERVAL 60 MINUTE AS start_time,
        instant + INTERVAL 60 MINUTE AS end_time
    FROM $usable_points
    WHERE tier IS NULL OR tier IN (SELECT resolution FROM feed_catalog)
    UNION ALL BY NAME
    SELECT 'series' AS kind, request_id, tier, start_time, end_time
    FROM $usable_series
    UNION ALL BY NAME
    SELECT
        'area' AS kind,
        request_id, tier,
        instant - INTERVAL 30 MINUTE AS start_time,
        instant + INTERVAL 30 MINUTE AS end_time,
        south, north, west, east
    FROM $usable_areas
    WHERE tier IN (SELECT resolution FROM feed_catalog)
)
SELECT
    kind, request_id,
    CASE
        WHEN count(obs_time) = 0 THEN 'no_data_at_time'
        WHEN NOT bool_or(coalesce(tier, resolution) = resolution) THEN 'tier_missing'
        WHEN kind = 'area'
            AND NOT bool_or(
                tier = resolution AND lat::DOUBLE BETWEEN south AND north AND lon::DOUBLE BETWEEN west AND east
            )
            THEN 'empty_box'
    END AS cause
FROM requests
LEFT JOIN observations ON obs_time BETWEEN start_time AND end_time
GROUP BY kind, request_id
HAVING cause IS NOT NULL
