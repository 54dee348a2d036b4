WITH requests AS (
    SELECT split_part(file_name, '/', 1) AS server, request_time,
           epoch(request_time) - lag(epoch(request_time)) OVER (ORDER BY request_time) AS pause
    FROM {{timed_log_requests}}
), periods AS (
    SELECT *, count(*) FILTER (pause >= 365 * 86400) OVER (ORDER BY request_time) AS period
    FROM requests
), busiest AS (
    SELECT period, max(request_time) AS log_end FROM periods
    GROUP BY period ORDER BY count(*) DESC, period DESC LIMIT 1
), silences AS (
    SELECT server, lag(request_time) OVER (PARTITION BY server ORDER BY request_time) AS silent_from,
           request_time AS silent_until, date_diff('second', silent_from, request_time) AS seconds,
           seconds >= 365 * 86400 AS is_clock_jump
    FROM requests
    UNION ALL
    SELECT server, max(request_time), NULL, date_diff('second', max(request_time), log_end), false
    FROM periods JOIN busiest USING (period)
    GROUP BY server, log_end
)
SELECT * FROM silences WHERE seconds > 7200
