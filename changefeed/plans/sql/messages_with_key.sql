-- JSON-object records with the key "database" at the top level, whatever its value.
SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM binlog_messages
WHERE CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
           THEN list_contains(json_keys(value), 'database') ELSE false END ELSE false END
