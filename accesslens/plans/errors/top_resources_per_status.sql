SELECT status, resource, count(*) AS requests,
       row_number() OVER (PARTITION BY status ORDER BY count(*) DESC, resource)::INTEGER AS place,
       count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
FROM {{log_requests}}
GROUP BY status, resource
QUALIFY place <= 10
