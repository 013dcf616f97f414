-- List the fetches that would fill the archive's holes while the source still has those hours.
WITH holes AS (
    SELECT
        *,
        greatest(hole_start, TIMESTAMPTZ '2025-04-03 12:00:00+00' - INTERVAL 90 DAY) AS first_kept
    FROM $archive_holes
    JOIN feed_catalog USING (resolution)
),
chunks AS (
    SELECT
        *,
        least(chunk_start + to_hours(chunk_hours - 1), hole_end) AS chunk_end,
        printf(
            '[(%s):1:(%s)][(%s):1:(%s)][(%s):1:(%s)]',
            strftime(chunk_start, '%Y-%m-%dT%H:%M:%SZ'),
            strftime(chunk_end, '%Y-%m-%dT%H:%M:%SZ'),
            south::VARCHAR,
            north::VARCHAR,
            west::VARCHAR,
            east::VARCHAR
        ) AS ranges
    FROM (SELECT *, unnest(generate_series(first_kept, hole_end, to_hours(chunk_hours))) AS chunk_start FROM holes)
)
SELECT
    dataset, chunk_start, chunk_end, source_id,
    concat('water_u', ranges, ',water_v', ranges) AS subset_expr
FROM chunks
