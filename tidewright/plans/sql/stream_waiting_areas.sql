-- Match area requests that came before their data with the files that land afterwards, and report the wait.
SELECT
    request_id,
    count(*) AS matched_lines,
    min(landed_at) AS first_landed_at,
    (epoch_us(min(landed_at)) - epoch_us(received_at)) / 6e7 AS wait_minutes
FROM $usable_areas
JOIN $good_lines
    ON resolution = tier
    AND obs_time BETWEEN instant - INTERVAL 30 MINUTE AND instant + INTERVAL 30 MINUTE
    AND lat::DOUBLE BETWEEN south AND north
    AND lon::DOUBLE BETWEEN west AND east
    AND landed_at > received_at
    AND landed_at <= received_at + INTERVAL 12 HOUR
GROUP BY request_id, received_at
