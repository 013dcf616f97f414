-- Rehearse recovery: stop a collector between storing and logging, and let a second run finish the work.
WITH archive AS (
    SELECT
        resolution,
        obs_time::DATE AS obs_day,
        count(*) AS total_rows,
        avg(u) AS mean_u,
        avg(v) AS mean_v
    FROM (SELECT * FROM observations UNION ALL SELECT * FROM $collect_incremental)
    GROUP BY ALL
),
entries AS (
    SELECT dataset, last_time, rows_added
    FROM ingest_log
    UNION ALL
    SELECT dataset, max(obs_time), count(*)
    FROM $due_lines
    GROUP BY dataset, chunk_start
),
logged AS (
    SELECT
        resolution,
        last_time::DATE AS obs_day,
        count(*) AS log_entries,
        sum(rows_added)::BIGINT AS logged_rows
    FROM entries
    JOIN feed_catalog USING (dataset)
    GROUP BY ALL
)
SELECT archive.*, coalesce(log_entries, 0) AS log_entries, coalesce(logged_rows, 0) AS logged_rows
FROM archive
LEFT JOIN logged USING (resolution, obs_day)
