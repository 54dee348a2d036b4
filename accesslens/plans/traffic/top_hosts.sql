SELECT *, row_number() OVER (ORDER BY requests DESC, host)::INTEGER AS place
FROM {{host_counts}}
QUALIFY place <= 10
