SELECT row_number() OVER (PARTITION BY topic ORDER BY packed.seq, metric) AS seq,
       topic, metric, payload
FROM {{pack_metrics}} packed
