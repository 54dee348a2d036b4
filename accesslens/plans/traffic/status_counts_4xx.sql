SELECT * FROM {{status_counts}} WHERE status BETWEEN 400 AND 499
