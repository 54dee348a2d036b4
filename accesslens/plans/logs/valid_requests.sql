SELECT line_id, file_name, host, ident, user_id, time_raw, method, resource, protocol, status, bytes
FROM {{log_requests}}
