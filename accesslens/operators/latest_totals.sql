-- Each key's total in the newest message that names it.
SELECT topic, metric, metric_key, arg_max(total, seq) AS total, max(seq) AS seq
FROM {{unpack_metrics}}
GROUP BY ALL
