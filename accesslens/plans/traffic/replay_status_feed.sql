SELECT batch_start, status, count(*) AS added,
       (sum(count(*)) OVER (PARTITION BY status ORDER BY batch_start))::BIGINT AS total
FROM {{batched_requests}}
GROUP BY batch_start, status
