SELECT referrer, resource, count(*) AS hits, count(DISTINCT host) AS hosts,
       min(line_id) AS first_line_id
FROM {{log_requests}}
WHERE status IN (404, 410) AND referrer NOT IN ('', '-')
GROUP BY referrer, resource
