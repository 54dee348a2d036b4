WITH totals AS {{store_result_stream}}, mismatches AS (
    SELECT topic FROM totals
    WHERE regexp_full_match(metric_key, '[45]\d\d')
    GROUP BY topic, metric_key
    HAVING max(total) FILTER (metric = 'ResCodesAll')
        IS DISTINCT FROM max(total) FILTER (metric = 'ResCodes' || metric_key[1] || 'xx')
)
SELECT topic, metric, topic || '_' || metric AS unique_key, count(*) AS entries,
       '{' || string_agg(metric_key || '=' || total, ', ' ORDER BY total DESC, metric_key) || '}'
           AS key_val,
       (SELECT count(*) FROM mismatches WHERE mismatches.topic = totals.topic) AS topic_mismatches
FROM totals
GROUP BY topic, metric
