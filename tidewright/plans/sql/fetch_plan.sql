-- List the intervals that each dataset still has to fetch, with the subset expression for the source.
WITH feeds AS (
    SELECT
        *,
        TIMESTAMPTZ '2025-04-03 12:00:00+00' AS run_hour,
        coalesce(mark + INTERVAL 1 HOUR, run_hour - INTERVAL 90 DAY) AS start_time
    FROM feed_catalog
    LEFT JOIN $marks USING (dataset)
),
chunks AS (
    SELECT
        *,
        least(chunk_start + to_hours(chunk_hours - 1), run_hour) AS chunk_end,
        concat(
            '[(',
            strftime(chunk_start, '%Y-%m-%dT%H:%M:%SZ'),
            '):1:(',
            strftime(chunk_end, '%Y-%m-%dT%H:%M:%SZ'),
            ')][(',
            south,
            '):1:(',
            north,
            ')][(',
            west,
            '):1:(',
            east,
            ')]'
        ) AS ranges
    FROM (SELECT *, unnest(range(start_time, run_hour, to_hours(chunk_hours))) AS chunk_start FROM feeds)
)
SELECT
    dataset, chunk_start, chunk_end, source_id,
    concat('water_u', ranges, ',water_v', ranges) AS subset_expr
FROM chunks
