WITH listed AS (
    SELECT * EXCLUDE (key_val), string_split(key_val[2:-2], ', ') AS items
    FROM {{well_formed_documents}}
    WHERE key_val <> '{}'
), entries AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS entry_no,
           regexp_extract(unnest(items), '^(.+)=(\d+)$', ['metric_key', 'total']) AS e
    FROM listed
)
SELECT document_id, topic, metric, e.metric_key, arg_max(e.total::BIGINT, entry_no) AS total,
       is_live
FROM entries
GROUP BY ALL
