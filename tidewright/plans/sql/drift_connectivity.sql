-- Release an object from every measured cell each midnight, and count where they are a day later.
WITH links AS (
    SELECT
        resolution,
        floor(lat::DOUBLE * 16)::BIGINT AS from_row,
        floor(lon::DOUBLE * 16)::BIGINT AS from_col,
        floor(end_lat * 16)::BIGINT AS to_row,
        floor(end_lon * 16)::BIGINT AS to_col,
        count(*) AS objects
    FROM $daily_releases
    GROUP BY ALL
)
SELECT *, objects / sum(objects) OVER (PARTITION BY resolution, from_row, from_col) AS share
FROM links
