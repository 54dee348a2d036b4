SELECT * FROM {{archived_requests}} UNION ALL BY NAME SELECT * FROM {{log_requests}}
