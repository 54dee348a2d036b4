WITH cells AS (
    SELECT request_time::DATE AS request_day, section AS s,
           floor(status / 100)::BIGINT || 'xx' AS c, host, bytes
    FROM {{all_requests}}
    WHERE request_time IS NOT NULL
)
SELECT request_day, coalesce(s, 'all') AS section, coalesce(c, 'all') AS status_class,
       count(*) AS requests, count(DISTINCT host) AS hosts, sum(bytes)::DECIMAL(38, 0) AS bytes_sent
FROM cells
GROUP BY request_day, CUBE (s, c)
