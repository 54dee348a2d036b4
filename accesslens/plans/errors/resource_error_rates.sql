SELECT resource, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       count(*) FILTER (status BETWEEN 400 AND 499) AS errors_4xx,
       count(*) FILTER (status BETWEEN 500 AND 599) AS errors_5xx,
       count(DISTINCT host) FILTER (status >= 400) AS failing_hosts,
       errors / requests AS error_rate
FROM {{log_requests}}
GROUP BY resource
