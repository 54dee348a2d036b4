WITH totals AS {{recorded_metrics}}
SELECT * FROM {{report}} WHERE metric NOT LIKE 'ResCodes%'
