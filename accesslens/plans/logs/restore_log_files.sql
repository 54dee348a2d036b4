WITH records AS (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_key, msg_value,
           if(octet_length(msg_key) = 4 AND hex(msg_key) BETWEEN '00000001' AND '7FFFFFFF',
              TRY_CAST('0x' || hex(msg_key) AS BIGINT), NULL) AS line_no
    FROM raw_records
), kept AS (
    SELECT * FROM records
    WINDOW sender AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
    QUALIFY line_no IS NULL OR msg_key IS DISTINCT FROM lag(msg_key) OVER sender
         OR msg_value IS DISTINCT FROM lag(msg_value) OVER sender
), marked AS (
    SELECT *, line_no <= lag(line_no IGNORE NULLS) OVER sender AS opens_file FROM kept
    WINDOW sender AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
), filed AS (
    SELECT *, 1 + count(*) FILTER (opens_file) OVER sender AS file_no FROM marked
    WINDOW sender AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
), placed AS (
    SELECT *, line_no - row_number() OVER file AS ahead FROM filed
    WINDOW file AS (PARTITION BY topic, partition_no, file_no ORDER BY msg_offset)
)
SELECT topic, partition_no, msg_offset, file_no, line_no, coalesce(decode(msg_value), '') AS line,
       if(line_no IS NULL, NULL,
          greatest(ahead - coalesce(lag(ahead IGNORE NULLS) OVER file, 0), 0)) AS lost_before
FROM placed
WINDOW file AS (PARTITION BY topic, partition_no, file_no ORDER BY msg_offset)
