SELECT * EXCLUDE (topic) FROM {{recorded_metrics}} WHERE metric LIKE 'ResCodes%'
