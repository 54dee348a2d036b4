WITH totals AS {{log_metrics}}
SELECT * EXCLUDE (topic) FROM {{pie_shares}}
