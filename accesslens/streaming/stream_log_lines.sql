SELECT topic, partition_no, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
       TRY_CAST('0x' || hex(msg_key) AS BIGINT) AS line_no, decode(msg_value) AS line
FROM raw_records
WHERE lower(topic) = 'rawlogs'
