WITH totals AS {{recorded_metrics}}
SELECT * EXCLUDE (topic) FROM {{report}}
