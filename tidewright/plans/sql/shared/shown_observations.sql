-- Every stored row with its decimal values and the rounded values that an answer shows.
-- Positions search for their shortest decimal: DuckDB's cast to text is longer for a float midway between two.
SELECT
    *,
    round(decimal_lat, 6) AS shown_lat,
    round(decimal_lon, 6) AS shown_lon,
    round(decimal_u, 4) AS u_ms,
    round(decimal_v, 4) AS v_ms,
    round(sqrt(decimal_u * decimal_u + decimal_v * decimal_v), 4) AS speed_ms,
    round((degrees(atan2(decimal_u + 0.0, decimal_v + 0.0)) + 360) % 360, 1) AS direction_deg
FROM (
    SELECT
        *,
        u::VARCHAR::DOUBLE AS decimal_u,
        v::VARCHAR::DOUBLE AS decimal_v,
        list_filter(
            [round_even(lat::DOUBLE, d::INT) FOR d IN range(12)], lambda x: x::FLOAT = lat
        )[1] AS decimal_lat,
        list_filter(
            [round_even(lon::DOUBLE, d::INT) FOR d IN range(12)], lambda x: x::FLOAT = lon
        )[1] AS decimal_lon
    FROM observations
)
