-- Per topic partition: records, offset range, missing offsets and broker-time span.
SELECT topic_partition,
       count(*)::BIGINT AS records,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       (max(msg_offset) - min(msg_offset) + 1 - count(*))::BIGINT AS missing_offsets,
       min(broker_time) AS first_broker_time,
       max(broker_time) AS last_broker_time
FROM request_messages GROUP BY topic_partition
