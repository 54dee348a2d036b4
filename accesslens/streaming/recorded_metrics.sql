-- The six metrics over the recorded raw stream, as one monitor's totals.
WITH requests AS {{recorded_requests}}
SELECT 'analyzedData' AS topic, * FROM {{count_metrics}}
