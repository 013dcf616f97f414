-- Merge one entry per landed file into the ingest log, and show what that did to each entry.
WITH files AS (
    SELECT dataset, file_id, landed_at, max(obs_time) AS last_time, count(*) AS line_count
    FROM $good_lines
    GROUP BY ALL
),
entries AS (
    SELECT
        dataset, last_time,
        last(line_count ORDER BY landed_at, file_id) AS line_count,
        min(landed_at) AS landed_at
    FROM files
    GROUP BY ALL
)
SELECT
    dataset, last_time,
    coalesce(line_count, rows_added) AS rows_added,
    coalesce(l.ingested_at, landed_at) AS ingested_at,
    CASE WHEN l.ingested_at IS NULL THEN 'inserted' WHEN landed_at IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM ingest_log l
FULL JOIN entries USING (dataset, last_time)
