-- Report where the collector would resume each dataset and how many rows it would load, writing nothing.
WITH planned AS (
    SELECT dataset, count(*) AS chunks
    FROM $fetch_plan
    GROUP BY dataset
),
offered AS (
    SELECT
        dataset,
        count(DISTINCT chunk_start) AS filled_chunks,
        count(*) AS rows_offered,
        max(obs_time) AS new_mark
    FROM $due_lines
    GROUP BY dataset
)
SELECT
    dataset,
    CASE
        WHEN planned.chunks IS NULL THEN 'up_to_date'
        WHEN mark IS NULL THEN 'backfill'
        ELSE 'resume'
    END AS run_mode,
    coalesce(mark + INTERVAL 1 HOUR, TIMESTAMPTZ '2025-04-03 12:00:00+00' - INTERVAL 90 DAY) AS start_time,
    coalesce(planned.chunks, 0) AS chunks,
    coalesce(filled_chunks, 0) AS filled_chunks,
    coalesce(rows_offered, 0) AS rows_offered,
    new_mark
FROM feed_catalog
LEFT JOIN $marks USING (dataset)
LEFT JOIN planned USING (dataset)
LEFT JOIN offered USING (dataset)
