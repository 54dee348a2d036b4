-- The entries of the live documents.
SELECT topic, metric, metric_key, total FROM {{flatten_documents}} WHERE is_live
