WITH requests AS {{batched_requests}}, running AS (
    SELECT batch_start, metric, metric_key,
           (sum(count(*)) OVER (PARTITION BY metric, metric_key ORDER BY batch_start))::BIGINT
               AS total
    FROM {{metric_touches}}
    WHERE metric NOT LIKE 'ResCodes%'
    GROUP BY batch_start, metric, metric_key
)
SELECT *,
       row_number() OVER (PARTITION BY batch_start, metric
                          ORDER BY total DESC, metric_key)::INTEGER AS place
FROM running
QUALIFY place <= 10
