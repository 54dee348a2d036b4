SELECT host, count(*) AS requests FROM {{log_requests}} GROUP BY host
