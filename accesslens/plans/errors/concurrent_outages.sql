WITH changes AS (
    SELECT unnest([started_at, ended_at]) AS changed_at, unnest([1, -1]) AS step
    FROM {{outage_episodes}}
)
SELECT changed_at, count(*) FILTER (step = 1) AS started, count(*) FILTER (step = -1) AS ended,
       (sum(sum(step)) OVER (ORDER BY changed_at))::BIGINT AS resources_down
FROM changes
WHERE changed_at IS NOT NULL
GROUP BY changed_at
