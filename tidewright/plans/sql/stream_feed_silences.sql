-- Record every spell in which a dataset delivered nothing usable for too long.
SELECT
    dataset,
    lag(landed_at) OVER (PARTITION BY dataset ORDER BY landed_at) AS silent_from,
    landed_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 3.6e9 AS silent_hours
FROM (SELECT DISTINCT dataset, landed_at FROM $good_lines)
JOIN feed_catalog USING (dataset)
QUALIFY silent_hours > chunk_hours + 2
