SELECT resource, count(*) AS requests FROM {{log_requests}} GROUP BY resource
