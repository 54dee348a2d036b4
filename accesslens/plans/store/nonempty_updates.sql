SELECT DISTINCT seq, topic, metric, make_timestamp(epoch_us(sent_at)) AS sent_at, payload
FROM result_records
WHERE metric IS NOT NULL
  AND regexp_full_match(payload, '\[\([^[:space:]]+,\d{1,18}\)(, \([^[:space:]]+,\d{1,18}\))*\]')
