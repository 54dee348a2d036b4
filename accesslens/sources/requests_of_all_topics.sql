-- The requests of the recorded raw stream, whatever their topic.
WITH lines AS (
    SELECT topic, partition_no, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
           decode(msg_value) AS line
    FROM raw_records
), requests AS {{parse_valid}}
SELECT * FROM {{describe_requests}}
