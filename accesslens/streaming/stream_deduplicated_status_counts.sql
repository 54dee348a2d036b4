SELECT status, count(DISTINCT (topic, partition_no, msg_offset)) AS requests,
       count(*) - requests AS redeliveries
FROM {{recorded_requests}}
GROUP BY status
