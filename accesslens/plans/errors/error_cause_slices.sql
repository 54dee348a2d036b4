WITH labelled AS (
    SELECT 'day=' || request_time::DATE AS a, 'method=' || method AS b,
           'protocol=' || protocol AS c, 'section=' || section AS d,
           'server=' || split_part(file_name, '/', 1) AS e,
           status BETWEEN 500 AND 599 AS failed
    FROM {{timed_log_requests}}
), slices AS (
    SELECT concat_ws(' ', a, b, c, d, e) AS slice,
           list_count([a, b, c, d, e])::INTEGER AS attributes,
           count(*) AS requests, count(*) FILTER (failed) AS failures
    FROM labelled
    GROUP BY CUBE (a, b, c, d, e)
), compared AS (
    SELECT *, max(requests::HUGEINT) OVER () AS all_requests,
           max(failures::HUGEINT) OVER () AS all_failures
    FROM slices
)
SELECT slice, attributes, requests, failures,
       failures / requests * all_requests / all_failures AS lift
FROM compared
WHERE attributes BETWEEN 1 AND 3 AND failures > 0
  AND failures * 100 >= all_failures AND failures * all_requests >= 2 * all_failures * requests
