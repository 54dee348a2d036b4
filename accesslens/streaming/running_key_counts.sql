SELECT * EXCLUDE (topic) FROM {{recorded_metrics}} WHERE metric NOT LIKE 'ResCodes%'
