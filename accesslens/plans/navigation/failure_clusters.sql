WITH RECURSIVE failed AS (
    SELECT path, lag(path) OVER w AS previous,
           epoch(request_time) - lag(epoch(request_time)) OVER w AS pause
    FROM {{timed_log_requests}}
    WHERE status BETWEEN 500 AND 599
    WINDOW w AS (PARTITION BY host ORDER BY request_time, line_id)
), links AS (
    SELECT previous AS src, path AS dst FROM failed WHERE pause <= 60
    UNION SELECT path, previous FROM failed WHERE pause <= 60
), reach(path, origin) AS (
    SELECT DISTINCT path, path FROM failed
    UNION SELECT dst, origin FROM reach JOIN links ON src = path WHERE dst > origin
), paths AS (
    SELECT *
    FROM (SELECT path, count(*) AS failures FROM failed GROUP BY path)
    JOIN (SELECT path, min(origin) AS cluster FROM reach GROUP BY path) USING (path)
)
SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_paths,
       (sum(failures) OVER (PARTITION BY cluster))::BIGINT AS cluster_failures
FROM paths
