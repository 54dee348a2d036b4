-- The six reports of each topic in `totals`.
SELECT *,
       row_number() OVER (PARTITION BY topic, metric
                          ORDER BY total DESC, metric_key)::INTEGER AS place
FROM totals
WHERE metric IN ('ResCodesAll', 'ResCodes4xx', 'ResCodes5xx',
                 'IpAddress', 'Resources', 'ResourcesErrors')
QUALIFY place <= 10 OR metric LIKE 'ResCodes%'
