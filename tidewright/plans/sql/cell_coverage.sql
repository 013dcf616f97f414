-- Map how much of its tier's record each cell has, and its longest gap.
WITH seen AS (
    SELECT
        *,
        (
            epoch_us(obs_time) - lag(epoch_us(obs_time)) OVER (PARTITION BY resolution, lat, lon ORDER BY obs_time)
        ) / 3.6e9 AS gap,
        count(DISTINCT obs_time) OVER (PARTITION BY resolution) AS snapshots
    FROM $readings
)
SELECT
    resolution, lat, lon,
    min(obs_time) AS first_seen,
    max(obs_time) AS last_seen,
    count(*) AS times_seen,
    count(*) / max(snapshots) AS coverage,
    max(gap) AS longest_gap_hours
FROM seen
GROUP BY ALL
