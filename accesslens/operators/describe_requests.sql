-- The rows of `requests` with their path, section and request time in UTC (null if unreadable).
SELECT * EXCLUDE (t, local_time, zone_minutes),
       split_part(resource, '?', 1) AS path,
       coalesce(nullif(regexp_extract(resource, '^[^/?]*/[^/?]*/'), ''), '/') AS section,
       CASE WHEN TRY_CAST(t.h AS INTEGER) <= 23 AND zone_minutes <= 18 * 60
            THEN local_time - to_minutes(if(t.sign = '-', -zone_minutes, zone_minutes))
       END AS request_time
FROM (
    SELECT *,
           try_strptime(t.date || ' ' || t.h || t.rest, '%d/%b/%Y %H:%M:%S') AS local_time,
           TRY_CAST(t.zone_h AS INTEGER) * 60 + TRY_CAST(t.zone_m AS INTEGER) AS zone_minutes
    FROM (
        SELECT *, regexp_extract(
            time_raw,
            '^(\d\d?/[A-Za-z]{3}/(?:19|2\d)\d\d):(\d\d?)(:[0-5]\d:[0-5]\d) ([+-])(\d\d)([0-5]\d)$',
            ['date', 'h', 'rest', 'sign', 'zone_h', 'zone_m']) AS t
        FROM requests
    )
)
