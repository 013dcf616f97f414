-- Every landed line with its verdict and whatever could be read from it.
WITH split AS (
    SELECT
        *,
        string_split(line_text, ',') AS fields,
        list_transform(
            fields[2:5], lambda field: trim(field, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
        ) AS texts
    FROM grid_lines
    LEFT JOIN feed_catalog USING (dataset)
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                THEN try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ
        END AS obs_time,
        list_transform(
            texts,
            lambda text:
                CASE
                    WHEN lower(text) = 'nan' THEN 'nan'::FLOAT
                    WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND isfinite(try_cast(text AS FLOAT))
                        THEN try_cast(text AS FLOAT)
                END
        ) AS numbers
    FROM split
)
SELECT
    file_id, line_no, dataset, landed_at, resolution, obs_time,
    numbers[1] AS lat,
    numbers[2] AS lon,
    numbers[3] AS u,
    numbers[4] AS v,
    CASE
        WHEN line_no <= 2 THEN 'header'
        WHEN resolution IS NULL THEN 'unknown_dataset'
        WHEN coalesce(len(fields), 0) < 5 THEN 'short'
        WHEN obs_time IS NULL THEN 'bad_time'
        WHEN list_count(numbers) < 4 OR isnan(lat) OR isnan(lon) THEN 'bad_number'
        WHEN isnan(u) OR isnan(v) THEN 'no_value'
        WHEN NOT (
            try_cast(texts[1] AS DOUBLE) BETWEEN south AND north
                AND try_cast(texts[2] AS DOUBLE) BETWEEN west AND east
        )
            THEN 'out_of_bounds'
        ELSE 'good'
    END AS verdict
FROM parsed
