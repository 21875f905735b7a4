-- Phone prefixes of complete orders that no region row has, with the changes and orders behind each.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value
  FROM binlog_messages WHERE topic = 'cdc.ins_order'),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM records),
images AS (
  SELECT json_extract_string(j, '$.data[0].order_id') AS order_id,
         json_extract_string(j, '$.data[0].policy_id') AS policy_id,
         json_extract_string(j, '$.data[0].tmobile') AS phone
  FROM objects
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') IS NOT NULL
    AND upper(json_extract_string(j, '$.type')) <> 'DELETE'
    AND json_type(json_extract(j, '$.data')) = 'ARRAY'
    AND json_type(json_extract(j, '$.data[0]')) = 'OBJECT')
SELECT substr(phone, 1, 7) AS tmobile, count(*) AS changes, count(DISTINCT order_id) AS orders
FROM images
WHERE order_id <> '' AND policy_id <> '' AND length(phone) = 11
  AND NOT EXISTS (SELECT 1 FROM phone_regions d WHERE d.phone = substr(images.phone, 1, 7))
GROUP BY ALL
