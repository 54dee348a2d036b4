WITH earlier AS (
    SELECT resource, count(*) AS old_requests, count(*) FILTER (status >= 400) AS old_errors
    FROM {{archived_requests}}
    GROUP BY resource
), judged AS (
    SELECT resource,
           CASE WHEN old_requests IS NULL THEN 'new_resource'
                WHEN old_errors = 0 THEN 'newly_failing'
                WHEN errors::HUGEINT * old_requests >= 2 * old_errors::HUGEINT * requests
                     THEN 'worse'
           END AS verdict,
           requests, errors, coalesce(old_requests, 0) AS old_requests,
           coalesce(old_errors, 0) AS old_errors
    FROM {{resource_error_rates}} LEFT JOIN earlier USING (resource)
)
SELECT * FROM judged WHERE errors >= 3 AND verdict IS NOT NULL
