WITH stages AS (
    SELECT line_id, file_name, line AS s0, replace(s0, chr(9), ' ') AS s1,
           regexp_replace(s1, '^ +', '') AS s2,
           regexp_replace(s2, '^[^[:space:]]+:\d+ ((?:[^[:space:]]+ ){3}\[)', '\1') AS s3,
           if(regexp_matches(s3, '^[^"]*"[A-Z]+ HTTP/'), s3, regexp_replace(
               s3,
               '^((?:[^[:space:]]+ ){3}\[[\w:/]+[[:space:]][+-]\d{4}\] '
               || '"[A-Z]+ [^[:space:]]+)(" \d{3} )',
               '\1 HTTP/0.9\2')) AS s4,
           regexp_replace(s4, '(" \d{3}) -([[:space:]]|$)', '\1 0\2') AS s5
    FROM log_lines ANTI JOIN {{log_requests}} USING (line_id)
), lines AS (
    SELECT line_id, file_name, unnest([s4, s5]) AS line, unnest([NULL, 'dash_size']) AS last_repair,
           concat_ws(' ', if(s1 <> s0, 'tabs', NULL), if(s2 <> s1, 'leading_space', NULL),
                     if(s3 <> s2, 'virtual_host', NULL), if(s4 <> s3, 'no_protocol', NULL))
                         AS first_repairs
    FROM stages
)
SELECT line_id, file_name, concat_ws(' ', nullif(first_repairs, ''), last_repair) AS repairs,
       host, ident, user_id, time_raw, method, resource, protocol, status, bytes
FROM {{parse_valid}}
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY last_repair NULLS FIRST) = 1
