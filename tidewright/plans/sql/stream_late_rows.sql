-- Track a high-water mark per dataset as files land, and report how much of each file came too late.
WITH good AS MATERIALIZED $good_lines,
files AS (
    SELECT file_id, dataset, landed_at, max(obs_time) AS latest
    FROM good
    GROUP BY ALL
),
marked AS (
    SELECT
        file_id,
        (SELECT max(latest) FROM files e WHERE e.dataset = f.dataset AND e.landed_at < f.landed_at) AS mark_before
    FROM files f
)
SELECT
    file_id, dataset, mark_before,
    count(*) AS good_lines,
    count(*) FILTER (obs_time < mark_before + INTERVAL 1 HOUR) AS late_lines,
    mark_before IS NULL OR max(obs_time) > mark_before AS advances_mark
FROM good
JOIN marked USING (file_id)
GROUP BY file_id, dataset, mark_before
