-- Summarise each requested series: completeness, mean and peak speed, and net displacement.
SELECT
    request_id, resolution,
    count(*)::INT AS hours_found,
    (floor(epoch(any_value(end_time)) / 3600) - floor(epoch(any_value(start_time)) / 3600) + 1)::INT AS hours_asked,
    count(DISTINCT (lat, lon))::INT AS cells_used,
    avg(speed_ms) AS mean_speed_ms,
    max(speed_ms) AS max_speed_ms,
    first(obs_time ORDER BY speed_ms DESC, obs_time) AS peak_time,
    round(sum(u_ms) * 3.6, 5) AS east_km,
    round(sum(v_ms) * 3.6, 5) AS north_km
FROM $series_lookup
JOIN $usable_series USING (request_id)
GROUP BY request_id, resolution
