WITH steps AS (
    SELECT *, lag(total) OVER (PARTITION BY topic, metric, metric_key ORDER BY seq) AS previous
    FROM {{unpack_metrics}}
    WHERE metric IN ('ResCodesAll', 'ResCodes4xx', 'ResCodes5xx')
)
SELECT topic, metric, metric_key, count(*) AS readings,
       count(*) FILTER (total < previous) AS resets,
       max(seq) FILTER (total < previous) AS last_reset_seq,
       arg_max(total, seq) AS last_total,
       (arg_max(total, seq) + coalesce(sum(previous) FILTER (total < previous), 0))::BIGINT
           AS repaired_total
FROM steps
GROUP BY topic, metric, metric_key
