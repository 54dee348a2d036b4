WITH dashed AS (
    SELECT regexp_extract(
        line,
        '^(?:[^[:space:]]+ ){3}\[[\w:/]+[[:space:]][+-]\d{4}\] '
        || '"[^[:space:]]+ ([^[:space:]]+) [^[:space:]]+" (\d{3}) -(?:[[:space:]]|$)',
        ['resource', 'status']) AS d
    FROM log_lines
), seen AS (
    SELECT d.resource, TRY_CAST(d.status AS INTEGER) AS status, true AS hidden FROM dashed
    UNION ALL SELECT resource, status, false FROM {{log_requests}}
)
SELECT resource, status, count(*) FILTER (NOT hidden) AS counted_errors,
       count(*) FILTER (hidden) AS hidden_errors, hidden_errors / count(*) AS hidden_share
FROM seen
WHERE status >= 400
GROUP BY resource, status
HAVING bool_or(hidden)
