-- Measure per dataset and day how long readings take from observation to first landing.
WITH delays AS (
    SELECT
        dataset,
        obs_time::DATE AS obs_day,
        (epoch_us(min(landed_at)) - epoch_us(obs_time)) / 60000000 AS delay
    FROM $good_lines
    GROUP BY dataset, obs_time, lat, lon
)
SELECT
    dataset, obs_day,
    count(*) AS readings,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_minutes,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_minutes,
    max(delay) AS max_minutes,
    count(*) FILTER (delay > 120) AS slow_readings
FROM delays
GROUP BY dataset, obs_day
