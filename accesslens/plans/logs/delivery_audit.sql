WITH records AS (
    SELECT topic, partition_no, msg_offset, msg_key, msg_value, count(*) AS copies
    FROM raw_records
    GROUP BY ALL
), steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER w - 1 AS gap,
           msg_key = lag(msg_key) OVER w AND msg_value = lag(msg_value) OVER w AS is_resent
    FROM records
    WINDOW w AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
SELECT topic, partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) - (count(*) - 1) AS missing,
       coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (is_resent) AS resent, count(*) FILTER (msg_value IS NULL) AS null_values
FROM steps
GROUP BY topic, partition_no
