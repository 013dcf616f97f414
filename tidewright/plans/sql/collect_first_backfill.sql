-- Run the collector for the first time, creating the archive and the log from the last days of landed files.
WITH chunks AS (
    SELECT
        dataset, chunk_hours, run_hour,
        unnest(range(run_hour - INTERVAL 90 DAY, run_hour, to_hours(chunk_hours))) AS chunk_start
    FROM (SELECT *, TIMESTAMPTZ '2025-04-03 12:00:00+00' AS run_hour FROM feed_catalog)
),
offered AS (
    SELECT
        g.*, chunk_start,
        row_number() OVER (PARTITION BY resolution, obs_time, lat, lon ORDER BY u, v) = 1 AS is_stored
    FROM $good_lines g
    JOIN chunks c
        ON c.dataset = g.dataset
        AND obs_time BETWEEN chunk_start AND least(chunk_start + to_hours(chunk_hours - 1), run_hour)
)
SELECT
    dataset,
    max(obs_time) AS last_time,
    count(*) AS rows_added,
    TIMESTAMPTZ '2025-04-03 12:05:00+00' AS ingested_at,
    count(*) FILTER (is_stored) AS rows_stored,
    avg(u) FILTER (is_stored) AS mean_u
FROM offered
GROUP BY dataset, chunk_start
