-- Store the point answers, run the collector, and update just the answers that its new rows change.
WITH earlier AS MATERIALIZED $point_lookup,
grown AS MATERIALIZED (
    SELECT *
    FROM observations
    UNION ALL
    SELECT *
    FROM $collect_incremental
),
later AS (
    WITH observations AS (
        SELECT *
        FROM grown
    )
    SELECT *
    FROM $point_lookup
)
SELECT
    request_id,
    if(earlier.status = 'ok', 'replaced', 'filled') AS outcome,
    earlier.resolution AS old_resolution,
    changed.* EXCLUDE (request_id, status)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) changed
JOIN earlier USING (request_id)
