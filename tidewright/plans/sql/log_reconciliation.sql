-- Check every ingest log entry against the rows that the archive really holds for its span.
WITH entries AS (
    SELECT
        dataset, last_time,
        lag(last_time) OVER (PARTITION BY dataset ORDER BY last_time) AS previous_time,
        rows_added,
        resolution AS tier
    FROM ingest_log
    LEFT JOIN feed_catalog USING (dataset)
),
counted AS (
    SELECT
        e.*,
        count(obs_time) AS stored_rows,
        count(DISTINCT (obs_time, lat, lon)) FILTER (obs_time IS NOT NULL) AS stored_readings
    FROM entries e
    LEFT JOIN observations
        ON resolution = tier
        AND obs_time <= last_time
        AND obs_time > coalesce(previous_time, '-infinity')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (tier),
    CASE
        WHEN tier IS NULL THEN 'unknown_dataset'
        WHEN stored_rows = rows_added THEN 'match'
        WHEN stored_readings = rows_added THEN 'replayed'
        WHEN stored_rows > rows_added THEN 'surplus'
        ELSE 'deficit'
    END AS verdict
FROM counted
