SELECT * EXCLUDE (versions) FROM {{compact_metric_store}} WHERE metric = 'ResourcesErrors'
