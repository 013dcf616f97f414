-- Blend the tiers into one hourly field of the finest data in each place, and store it by day.
WITH per_tier AS (
    SELECT
        date_trunc('hour', obs_time) AS hour_start,
        floor(lat::DOUBLE * 16)::INT AS tile_row,
        floor(lon::DOUBLE * 16)::INT AS tile_col,
        resolution, res_rank,
        count(*) AS readings,
        avg(u) AS mean_u,
        avg(v) AS mean_v
    FROM $gridded_readings
    GROUP BY ALL
)
SELECT * EXCLUDE (res_rank), (count(*) OVER place)::INT AS tiers
FROM per_tier
WINDOW place AS (PARTITION BY hour_start, tile_row, tile_col)
QUALIFY res_rank = min(res_rank) OVER place
