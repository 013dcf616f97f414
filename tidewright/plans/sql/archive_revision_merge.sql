-- Upsert the landed data so that the newest delivery of each reading wins, and report what changed.
WITH newest AS (
    SELECT *
    FROM $good_lines
    QUALIFY row_number() OVER (
        PARTITION BY resolution, obs_time, lat, lon ORDER BY landed_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT
    resolution, obs_time, lat, lon,
    if(r.u IS NULL, 'inserted', 'updated') AS outcome,
    r.u AS old_u,
    r.v AS old_v,
    n.u, n.v
FROM newest n
LEFT JOIN $readings r USING (resolution, obs_time, lat, lon)
WHERE n.u IS DISTINCT FROM r.u OR n.v IS DISTINCT FROM r.v
