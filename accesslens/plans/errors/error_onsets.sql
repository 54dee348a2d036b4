WITH hourly AS (
    SELECT path, date_trunc('hour', request_time) AS since, count(*) AS n,
           count(*) FILTER (status >= 400) AS e
    FROM {{timed_log_requests}}
    GROUP BY ALL
), splits AS (
    SELECT path, since, (sum(n) OVER forward - n)::BIGINT AS requests_before,
           (sum(n) OVER backward)::BIGINT AS requests_since,
           (sum(e) OVER forward - e)::BIGINT AS errors_before,
           (sum(e) OVER backward)::BIGINT AS errors_since
    FROM hourly
    WINDOW forward AS (PARTITION BY path ORDER BY since),
           backward AS (PARTITION BY path ORDER BY since DESC)
), onsets AS (
    SELECT * FROM splits
    QUALIFY row_number() OVER (
                PARTITION BY path
                ORDER BY errors_since * requests_before - errors_before * requests_since DESC, since
            ) = 1
        AND errors_since >= 5
        AND errors_since * requests_before >= 2 * (errors_before + 1) * requests_since
), mended AS (
    SELECT path, l.requests_before - o.requests_before AS bad_requests,
           (l.errors_before - o.errors_before) * l.requests_since AS due
    FROM onsets o JOIN splits l USING (path)
    WHERE l.since > o.since AND due >= 3 * bad_requests AND due >= 2 * l.errors_since * bad_requests
      AND l.errors_since * o.requests_before < 2 * (o.errors_before + 1) * l.requests_since
)
SELECT * FROM onsets ANTI JOIN mended USING (path)
