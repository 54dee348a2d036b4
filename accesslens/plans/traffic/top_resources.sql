SELECT *, row_number() OVER (ORDER BY requests DESC, resource)::INTEGER AS place
FROM {{resource_counts}}
QUALIFY place <= 10
