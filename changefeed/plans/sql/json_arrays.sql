-- Records whose text is one JSON array.
SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM binlog_messages
WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END
