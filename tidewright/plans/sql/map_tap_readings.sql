-- Describe the arrow nearest to every tap on a map view, if one is close enough.
WITH tapped AS (
    SELECT view_id, unnest(taps) AS tap, generate_subscripts(taps, 1)::INT AS tap_no
    FROM map_views
),
measured AS (
    SELECT
        *,
        sqrt((lat - tap.lat) * (lat - tap.lat) + (lon - tap.lon) * (lon - tap.lon)) AS distance
    FROM tapped
    JOIN $map_view_arrows USING (view_id)
    WHERE isfinite(tap.lat) AND isfinite(tap.lon)
)
SELECT
    view_id, tap_no, obs_time, lat, lon,
    round(knots, 2) AS knots,
    compass,
    ['↑', '↗', '→', '↘', '↓', '↙', '←', '↖'][floor(direction_deg / 45 + 0.5)::INT % 8 + 1] AS arrow
FROM measured
JOIN $compass_points ON sector = floor(direction_deg / 22.5 + 0.5) % 16
WHERE distance < 0.02::DOUBLE
QUALIFY row_number() OVER (PARTITION BY view_id, tap_no ORDER BY distance, seq) = 1
