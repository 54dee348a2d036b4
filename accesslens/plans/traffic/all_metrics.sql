WITH requests AS {{archived_requests}}
SELECT * FROM {{count_metrics}}
