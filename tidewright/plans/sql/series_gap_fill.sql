-- Make each requested series regular, interpolating short gaps and marking long ones.
WITH series AS MATERIALIZED $series_lookup,
hours AS (
    SELECT
        request_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM series
    GROUP BY request_id
),
flanked AS (
    SELECT
        h.*,
        b AS earlier,
        a AS later,
        (epoch(a.hour_start) - epoch(b.hour_start)) / 3600 AS stride,
        (epoch(h.hour_start) - epoch(b.hour_start)) / 3600 AS elapsed
    FROM hours h
    ASOF JOIN series b ON b.request_id = h.request_id AND b.hour_start <= h.hour_start
    ASOF JOIN series a ON a.request_id = h.request_id AND a.hour_start >= h.hour_start
)
SELECT
    request_id, hour_start,
    CASE
        WHEN stride = 0 THEN earlier.u_ms
        WHEN stride <= 7 THEN round(earlier.u_ms + (later.u_ms - earlier.u_ms) * elapsed / stride, 8)
    END AS u_ms,
    CASE
        WHEN stride = 0 THEN earlier.v_ms
        WHEN stride <= 7 THEN round(earlier.v_ms + (later.v_ms - earlier.v_ms) * elapsed / stride, 8)
    END AS v_ms,
    CASE WHEN stride = 0 THEN 'observed' WHEN stride <= 7 THEN 'interpolated' ELSE 'missing' END AS origin
FROM flanked
