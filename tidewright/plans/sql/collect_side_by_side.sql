-- Run the coarsest dataset's backfill and the hourly collection at once, on one archive and log.
WITH feeds AS (
    SELECT
        dataset, resolution, chunk_hours,
        res_rank = max(res_rank) OVER () AS is_backfilled,
        TIMESTAMPTZ '2025-04-03 12:00:00+00' - to_hours(if(is_backfilled, 3, 0)) AS run_hour,
        coalesce(mark + INTERVAL 1 HOUR, run_hour - INTERVAL 90 DAY) AS start_time
    FROM feed_catalog
    LEFT JOIN $marks USING (dataset)
),
chunks AS (
    SELECT *, unnest(range(start_time, run_hour, to_hours(chunk_hours))) AS chunk_start
    FROM feeds
),
offered AS MATERIALIZED (
    SELECT g.*, chunk_start
    FROM $good_lines g
    JOIN chunks c
        ON g.dataset = c.dataset
        AND obs_time BETWEEN chunk_start AND least(chunk_start + to_hours(chunk_hours - 1), run_hour)
),
added AS (
    SELECT resolution, min(u) AS u
    FROM offered
    ANTI JOIN observations USING (resolution, obs_time, lat, lon)
    GROUP BY resolution, obs_time, lat, lon
),
stored AS (
    SELECT resolution, count(*) AS total_rows, avg(u) AS mean_u
    FROM (SELECT resolution, u FROM observations UNION ALL SELECT * FROM added)
    GROUP BY ALL
),
logged AS (
    SELECT dataset, count(*) AS log_entries, max(last_time) AS mark
    FROM (
        SELECT dataset, last_time FROM ingest_log
        UNION ALL
        SELECT dataset, max(obs_time) FROM offered GROUP BY dataset, chunk_start
    )
    GROUP BY ALL
),
runs AS (
    SELECT
        if(is_backfilled, 'backfill', 'hourly') AS run_name, dataset, resolution,
        if(start_time < run_hour, 'loaded', 'up_to_date') AS outcome,
        (SELECT count(*) FROM offered WHERE offered.dataset = feeds.dataset) AS rows_offered
    FROM feeds
    UNION ALL
    SELECT 'hourly', dataset, resolution, 'skipped', 0
    FROM feeds
    WHERE is_backfilled
)
SELECT
    run_name, dataset, outcome, rows_offered,
    coalesce(total_rows, 0) AS total_rows, mean_u, coalesce(log_entries, 0) AS log_entries, mark
FROM runs
LEFT JOIN stored USING (resolution)
LEFT JOIN logged USING (dataset)
