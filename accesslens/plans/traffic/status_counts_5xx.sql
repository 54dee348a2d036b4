SELECT * FROM {{status_counts}} WHERE status BETWEEN 500 AND 599
