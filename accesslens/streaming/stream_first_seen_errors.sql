SELECT path, status, count(*) AS occurrences, min(msg_time) AS first_seen,
       first(host ORDER BY msg_time, host) AS first_host
FROM {{recorded_requests}} ANTI JOIN {{archived_requests}} USING (path, status)
WHERE status >= 400
GROUP BY path, status
