-- Find the datasets whose collection has stalled, and write the alert message for them.
SELECT
    dataset,
    mark AS last_time,
    (epoch(TIMESTAMPTZ '2025-04-03 12:05:00+00') - epoch(mark)) / 3600 AS age_hours,
    (row_number() OVER (ORDER BY res_rank DESC))::INT AS line_no,
    printf(
        '• `%s` — last data %s UTC (%.1fh ago)', dataset, strftime(mark, '%Y-%m-%d %H:%M'), age_hours
    ) AS alert_line
FROM feed_catalog
JOIN $marks USING (dataset)
WHERE age_hours > 2 AND age_hours < 168
