WITH levels AS (
    SELECT path, status, unnest(range(1, len(string_split(path, '/')))) AS depth
    FROM {{log_requests}}
)
SELECT array_to_string(string_split(path, '/')[:depth] || [''], '/') AS folder,
       depth::INTEGER AS depth,
       count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT path) AS paths, count(DISTINCT path) FILTER (status >= 400) AS failing_paths
FROM levels
GROUP BY ALL
