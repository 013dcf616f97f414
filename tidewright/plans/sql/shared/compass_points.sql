-- The 16 compass points, numbered clockwise from north.
SELECT
    unnest(range(16)) AS sector,
    unnest(
        ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW']
    ) AS compass
