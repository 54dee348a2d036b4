SELECT status::VARCHAR AS metric_key, requests AS total,
       (row_number() OVER (ORDER BY status) - 1)::INTEGER AS bar_no
FROM {{status_counts}}
