WITH routed AS (
    SELECT method, resource, status,
           array_to_string(
               [if(regexp_full_match(s, '\d+'), '{id}', s) FOR s IN string_split(path, '/')], '/'
           ) AS route
    FROM {{log_requests}}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY method, route, status) AS with_status FROM routed
)
SELECT method, route, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT resource) FILTER (status >= 400) AS failing_resources,
       first(status ORDER BY with_status DESC, status) FILTER (status >= 400) AS top_status
FROM counted
GROUP BY method, route
HAVING errors > 0
