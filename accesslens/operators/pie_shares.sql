-- The status metrics among `totals`, with percentages whose exact halves go to the even digit.
WITH scaled AS (
    SELECT *, total::HUGEINT * 1000 AS part,
           nullif(sum(total) OVER (PARTITION BY topic, metric), 0) AS whole
    FROM totals
    WHERE metric IN ('ResCodesAll', 'ResCodes4xx', 'ResCodes5xx')
)
SELECT topic, metric, metric_key, total,
       (part // whole + if(2 * (part % whole) + part // whole % 2 > whole, 1, 0))::DOUBLE / 10
           AS pct
FROM scaled
