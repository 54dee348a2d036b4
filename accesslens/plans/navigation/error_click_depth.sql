WITH RECURSIVE visited AS (
    SELECT path, status, referrer FROM {{log_requests}}
), links AS (
    SELECT DISTINCT split_part(referrer[length('https://www.tolvena.example/'):], '?', 1) AS src,
           path AS dst
    FROM visited
    WHERE starts_with(referrer, 'https://www.tolvena.example/')
), routes(path, clicks, via) USING KEY (path) AS (
    SELECT '/', 0, NULL::VARCHAR
    UNION ALL
    SELECT dst, min(clicks) + 1, min(src)
    FROM routes JOIN links ON src = path
    WHERE dst NOT IN (SELECT path FROM recurring.routes)
    GROUP BY dst
)
SELECT path, count(*) FILTER (status >= 400) AS errors, clicks, via
FROM visited LEFT JOIN routes USING (path)
GROUP BY ALL
