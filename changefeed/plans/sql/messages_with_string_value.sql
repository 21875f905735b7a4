-- JSON-object records with a top-level field holding exactly the JSON string "INSERT".
WITH objects AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM binlog_messages
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
SELECT topic, kafka_partition, kafka_offset, value FROM objects
WHERE list_bool_or([json_type(value, '$."' || replace(k, '"', '\"') || '"') = 'VARCHAR'
                    AND json_extract_string(value, '$."' || replace(k, '"', '\"') || '"') = 'INSERT'
                    FOR k IN json_keys(value)])
