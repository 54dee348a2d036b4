WITH routed AS (
    SELECT split_part(file_name, '/', 1) AS server, (status BETWEEN 500 AND 599)::INTEGER AS failed,
           [if(regexp_full_match(s, '\d+'), '{id}', s) FOR s IN string_split(path, '/')] AS route
    FROM {{log_requests}}
), served AS (
    SELECT server, count(*) AS n, sum(failed) AS f,
           (sum(f) OVER (PARTITION BY route) - f) / nullif(sum(n) OVER (PARTITION BY route) - n, 0)
               AS rate
    FROM routed
    GROUP BY server, route
)
SELECT server, sum(n)::BIGINT AS requests, sum(f)::BIGINT AS failures,
       round(sum(coalesce(rate * n, f)), 6) AS expected_failures,
       (failures - expected_failures) / sqrt(expected_failures + 1) AS excess,
       excess > 3 AS is_outlier
FROM served
GROUP BY server
