-- Extract one tier over a time range and a box from the stored archive, opening no other tier or day.
SELECT *
FROM observations
WHERE resolution = '2km'
    AND obs_time BETWEEN TIMESTAMPTZ '2025-01-04 06:00:00+00' AND TIMESTAMPTZ '2025-03-20 18:00:00+00'
    AND lat::DOUBLE BETWEEN 35.786::DOUBLE AND 45
    AND lon::DOUBLE BETWEEN -154.222::DOUBLE AND -140
