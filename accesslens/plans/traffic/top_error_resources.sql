SELECT *, row_number() OVER (ORDER BY errors DESC, resource)::INTEGER AS place
FROM {{resource_error_counts}}
QUALIFY place <= 10
