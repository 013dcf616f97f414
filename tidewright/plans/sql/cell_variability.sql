-- Give the long-term mean flow, eddy energy and variance ellipse of every cell.
WITH moments AS (
    SELECT
        resolution, lat, lon,
        count(*) AS readings,
        avg(u) AS mean_u,
        avg(v) AS mean_v,
        var_pop(u) AS a,
        var_pop(v) AS b,
        covar_pop(u, v) AS c,
        (a + b - sqrt((a - b) * (a - b) + 4 * c * c)) / 2 AS smaller
    FROM $readings
    GROUP BY ALL
    HAVING count(*) >= 24
)
SELECT
    * EXCLUDE (a, b, c, smaller),
    (a + b) / 2 AS eddy_energy,
    sqrt((a + b + sqrt((a - b) * (a - b) + 4 * c * c)) / 2) AS major_std,
    if(smaller > 1e-13 * eddy_energy, sqrt(smaller), 0) AS minor_std,
    if(a = b AND c = 0, NULL, (270 - degrees(atan2(2 * c, a - b)) / 2) % 180) AS axis_deg
FROM moments
