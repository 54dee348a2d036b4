WITH listed AS (
    SELECT * EXCLUDE (payload), string_split(payload[2:-2], ', ') AS items FROM {{nonempty_updates}}
), entries AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS entry_no,
           regexp_extract(unnest(items), '^\((.+),(\d+)\)$', ['metric_key', 'total']) AS e
    FROM listed
)
SELECT topic, seq, metric, sent_at, e.metric_key, arg_max(e.total::BIGINT, entry_no) AS total
FROM entries
GROUP BY ALL
