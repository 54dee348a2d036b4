WITH lines AS {{head_sample}}, tenths AS (
    SELECT line_id,
           length(printf('%s %s %s [%s] "%s %s %s" ',
                         host, ident, user_id, time_raw, method, resource, protocol)) AS kept
    FROM {{parse_valid}}
    WHERE status = 200
    QUALIFY row_number() OVER (ORDER BY line_no) % 10 = 0
)
SELECT line_no, line_id,
       coalesce(left(line, kept) || '404' || substr(line, kept + 4), line, '') AS line,
       kept IS NOT NULL AS changed
FROM lines LEFT JOIN tenths USING (line_id)
