SELECT line_id, host, ident, user_id, time_raw, method, resource, protocol, status, bytes,
       status IS NOT NULL AS is_valid
FROM log_lines LEFT JOIN {{log_requests}} USING (line_id)
