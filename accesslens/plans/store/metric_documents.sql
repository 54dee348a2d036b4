WITH totals AS {{compact_metric_store}}
SELECT * FROM {{to_documents}}
