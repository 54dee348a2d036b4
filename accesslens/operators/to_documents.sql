-- One document per topic and metric of `totals`, with ranked metrics cut to ten keys.
SELECT topic, metric, topic || '_' || metric AS unique_key, count(*) AS entries,
       '{' || string_agg(metric_key || '=' || total, ', ' ORDER BY total DESC, metric_key) || '}'
           AS key_val
FROM (
    SELECT * FROM totals
    QUALIFY row_number() OVER (PARTITION BY topic, metric ORDER BY total DESC, metric_key) <= 10
         OR metric NOT IN ('IpAddress', 'Resources', 'ResourcesErrors')
)
GROUP BY topic, metric
