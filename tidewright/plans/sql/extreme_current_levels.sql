-- Fit a Gumbel distribution to each cell's despiked daily peaks, by Newton's method on the equation of its scale.
WITH RECURSIVE daily AS (
    SELECT resolution, lat, lon, obs_day, max(speed) AS peak
    FROM $readings
    ANTI JOIN $spike_flags USING (resolution, obs_time, lat, lon)
    GROUP BY ALL
    HAVING count(*) >= 12
),
peaks AS MATERIALIZED (
    SELECT *, peak - min(peak) OVER cell AS excess
    FROM daily
    WINDOW cell AS (PARTITION BY resolution, lat, lon)
    QUALIFY count(*) OVER cell >= 20 AND max(peak) OVER cell - min(peak) OVER cell > 0.0001::DOUBLE
),
guesses(resolution, lat, lon, step, s) AS (
    SELECT resolution, lat, lon, 0, avg(excess) / 2
    FROM peaks
    GROUP BY ALL
    UNION ALL
    SELECT resolution, lat, lon, step + 1, s - (s - mean + tilted) / (1 + (tilted_square - tilted * tilted) / (s * s))
    FROM (
        SELECT
            resolution, lat, lon, step, s,
            avg(excess) AS mean,
            weighted_avg(excess, exp(-excess / s)) AS tilted,
            weighted_avg(excess * excess, exp(-excess / s)) AS tilted_square
        FROM guesses
        JOIN peaks USING (resolution, lat, lon)
        WHERE step < 30
        GROUP BY ALL
    )
)
SELECT
    resolution, lat, lon,
    count(*) AS days,
    max(peak) AS max_speed,
    min(peak) - s * ln(avg(exp(-excess / s))) AS peak_location,
    s AS peak_scale,
    peak_location - s * ln(-ln(1 - 1 / 30)) AS level_30,
    peak_location - s * ln(-ln(1 - 1 / 365)) AS level_365
FROM guesses
JOIN peaks USING (resolution, lat, lon)
WHERE step = 30
GROUP BY resolution, lat, lon, s
