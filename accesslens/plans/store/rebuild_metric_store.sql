WITH requests AS {{all_requests}},
    totals AS (SELECT 'analyzedData' AS topic, * FROM {{count_metrics}})
SELECT topic, metric, unique_key, key_val, true AS rebuilt FROM {{to_documents}}
UNION ALL
SELECT topic, metric, topic || '_' || metric, key_val, false
FROM {{well_formed_documents}}
WHERE is_live AND topic <> 'analyzedData'
