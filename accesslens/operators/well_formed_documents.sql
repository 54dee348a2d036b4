-- The readable documents, and whether each is the one that counts for its topic and metric.
SELECT *,
       metric IS NOT NULL
           AND document_id = min(document_id) OVER (PARTITION BY topic, metric) AS is_live
FROM stored_documents
WHERE regexp_full_match(key_val, '\{([^[:space:]]+=\d{1,18}(, [^[:space:]]+=\d{1,18})*)?\}')
