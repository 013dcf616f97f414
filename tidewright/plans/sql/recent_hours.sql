-- List the map slider's 24 hours, ending at the latest observation, with what each tier holds in each.
WITH hours AS (
    SELECT slider::INT AS slider, latest - to_hours(23 - slider) AS hour_start
    FROM range(24) positions(slider), (SELECT date_trunc('hour', max(obs_time)) AS latest FROM observations)
    WHERE latest IS NOT NULL
),
counted AS (
    SELECT slider, c.resolution, res_rank, hour_start, count(obs_time) AS total_rows
    FROM (hours JOIN feed_catalog c ON true)
    LEFT JOIN observations o ON o.resolution = c.resolution AND date_trunc('hour', obs_time) = hour_start
    GROUP BY ALL
)
SELECT
    slider, resolution, hour_start,
    strftime(hour_start, '%Y-%m-%d %H:%M:%S UTC') AS label,
    total_rows,
    total_rows > 0 AND row_number() OVER (PARTITION BY slider, total_rows > 0 ORDER BY res_rank) = 1 AS is_finest
FROM counted
