-- Every well-formed time text of any request, with the instant that it names.
WITH texts AS (
    SELECT time_text AS text
    FROM point_requests
    UNION
    SELECT time_text
    FROM area_requests
    UNION
    SELECT time_text
    FROM drift_requests
    UNION
    SELECT start_text
    FROM series_requests
    UNION
    SELECT end_text
    FROM series_requests
),
parts AS (
    SELECT
        text,
        unnest(
            regexp_extract(
                text,
                '\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(?:Z|([+-])(\d\d):(\d\d))?)?\z',
                ['calendar_day', 'hh', 'mi', 'ss', 'fraction', 'zone_sign', 'zone_hh', 'zone_mi']
            )
        )
    FROM texts
),
numbers AS (
    SELECT
        text,
        try_cast(calendar_day AS DATE) AS calendar_day,
        ('0' || hh)::BIGINT AS hh,
        ('0' || mi)::BIGINT AS mi,
        ('0' || ss)::BIGINT AS ss,
        rpad(fraction, 6, '0')::BIGINT AS micros,
        if(zone_sign = '-', -1, 1) AS zone_sign,
        ('0' || zone_hh)::BIGINT AS zone_hh,
        ('0' || zone_mi)::BIGINT AS zone_mi
    FROM parts
)
SELECT
    text,
    make_timestamptz(
        epoch_us(calendar_day)
            + ((hh * 60 + mi - zone_sign * (zone_hh * 60 + zone_mi)) * 60 + ss) * 1000000
            + micros
    ) AS instant
FROM numbers
WHERE year(calendar_day) >= 1
    AND hh < 24
    AND mi < 60
    AND ss < 60
    AND zone_mi < 60
    AND zone_hh * 60 + zone_mi <= 18 * 60
