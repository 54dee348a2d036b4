-- The six metrics over the current logs, as one monitor's totals.
WITH requests AS {{log_requests}}
SELECT 'analyzedData' AS topic, * FROM {{count_metrics}}
