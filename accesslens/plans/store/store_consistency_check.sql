SELECT topic, TRY_CAST(metric_key AS INTEGER) AS status,
       max(total) FILTER (metric = 'ResCodesAll') AS all_total,
       max(total) FILTER (metric = 'ResCodes' || metric_key[1] || 'xx') AS class_total
FROM {{stored_totals}}
WHERE regexp_full_match(metric_key, '[45]\d\d')
GROUP BY topic, metric_key
HAVING all_total IS DISTINCT FROM class_total
