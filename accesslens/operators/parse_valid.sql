-- The rows of `lines` whose line is a valid request, with its nine fields.
-- White space is spelled out because DuckDB's \s lacks the vertical tab.
SELECT * EXCLUDE (f), f.host, f.ident, f.user_id, f.time_raw, f.method, f.resource, f.protocol,
       TRY_CAST(f.status AS INTEGER) AS status, TRY_CAST(f.bytes AS BIGINT) AS bytes, f.referrer
FROM (
    SELECT *, regexp_extract(
        line,
        '^([^[:space:]]+) ([^[:space:]]+) ([^[:space:]]+) \[([\w:/]+[[:space:]][+-]\d{4})\] '
        || '"([^[:space:]]+) ([^[:space:]]+) ([^[:space:]]+)" (\d{3}) (\d+)(?: "([^"]*)")?',
        ['host', 'ident', 'user_id', 'time_raw', 'method', 'resource', 'protocol', 'status',
         'bytes', 'referrer']) AS f
    FROM lines
)
WHERE TRY_CAST(f.bytes AS BIGINT) IS NOT NULL
