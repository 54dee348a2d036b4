WITH counted AS (
    SELECT *, count(*) FILTER (status >= 400) OVER (PARTITION BY host, resource) AS resource_errors
    FROM {{log_requests}}
)
SELECT host, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT resource) AS resources, sum(bytes)::DECIMAL(38, 0) AS bytes_sent,
       first(resource ORDER BY resource_errors DESC, resource) FILTER (status >= 400)
           AS worst_resource,
       max(resource_errors) AS worst_errors
FROM counted
GROUP BY host
