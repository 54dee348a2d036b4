WITH lines AS (
    SELECT request_id,
           [host, ident, user_id, time_raw, method, resource, protocol,
            status::VARCHAR, bytes::VARCHAR] AS original,
           printf('%s %s %s [%s] "%s %s %s" %03d %d',
                  host, ident, user_id, time_raw, method, resource, protocol, status, bytes) AS line
    FROM {{archived_requests}}
    WHERE NOT regexp_matches(time_raw, '[\n\r]')
)
SELECT request_id, line
FROM {{parse_valid}}
WHERE original = [host, ident, user_id, time_raw, method, resource, protocol,
                  status::VARCHAR, bytes::VARCHAR]
