SELECT topic, metric_key, total,
       (row_number() OVER (PARTITION BY topic ORDER BY length(metric_key), metric_key) - 1)::INTEGER
           AS bar_no
FROM {{stored_totals}}
WHERE metric = 'ResCodesAll'
