SELECT resource, count(*) AS errors FROM {{log_requests}} WHERE status >= 400 GROUP BY resource
