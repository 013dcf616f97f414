-- Map where point requests get a far-away answer or none, and whether a coarser tier would have covered them.
WITH offers AS MATERIALIZED (
    SELECT request_id, resolution, res_rank, distance_deg < 0.05::DOUBLE AS is_near, distance_nm
    FROM $nearest_per_tier
    JOIN feed_catalog USING (resolution)
),
answers AS (
    SELECT r.request_id, r.lat, r.lon, a.status, o.is_near, o.distance_nm, c.res_rank AS asked_rank
    FROM $point_lookup a
    JOIN point_requests r ON r.request_id = a.request_id
    LEFT JOIN offers o ON o.request_id = a.request_id AND o.resolution = a.resolution
    LEFT JOIN feed_catalog c ON c.resolution = coalesce(a.resolution, r.resolution)
    WHERE a.status IN ('ok', 'no_data')
),
helped AS (
    SELECT DISTINCT a.request_id
    FROM answers a
    JOIN offers o ON o.request_id = a.request_id AND o.is_near AND o.res_rank > a.asked_rank
    WHERE a.is_near IS NOT TRUE
)
SELECT
    floor(lat * 8)::BIGINT AS tile_row,
    floor(lon * 8)::BIGINT AS tile_col,
    count(*) AS requests,
    count(*) FILTER (is_near) AS covered,
    count(*) FILTER (NOT is_near) AS far,
    count(*) FILTER (status = 'no_data') AS no_data,
    count(helped.request_id) AS covered_by_coarser,
    max(distance_nm) AS farthest_nm
FROM answers
LEFT JOIN helped ON helped.request_id = answers.request_id
GROUP BY ALL
