WITH progress AS (
    SELECT *, regexp_extract(
        line,
        '^((?:[^[:space:]]+ ){3}\[[\w:/]+[[:space:]][+-]\d{4}\])'
        || '(?:( "[^[:space:]]+ [^[:space:]]+ [^[:space:]]+")'
        || '(?:( \d{3} )(?:(\d+)|(-)(?:[[:space:]]|$))?)?)?',
        ['head', 'request', 'status', 'size', 'dash']) AS p
    FROM log_lines
), verdicts AS (
    SELECT file_name, line_id, CASE
        WHEN TRY_CAST(p.size AS BIGINT) IS NOT NULL THEN 'valid'
        WHEN line IS NULL OR regexp_full_match(line, '[[:space:]]*') THEN 'blank'
        WHEN p.head = '' THEN 'bad_head'
        WHEN p.request = '' THEN 'bad_request'
        WHEN p.status = '' THEN 'bad_status'
        WHEN p.size <> '' THEN 'size_overflow'
        WHEN p.dash <> '' THEN 'dash_size'
        ELSE 'bad_size' END AS verdict
    FROM progress
)
SELECT file_name, verdict, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share,
       min(line_id) AS first_line_id
FROM verdicts
GROUP BY file_name, verdict
