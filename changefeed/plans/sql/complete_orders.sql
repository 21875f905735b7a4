-- Kept order changes before the region lookup: ids, phone prefix, release time.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value
  FROM binlog_messages WHERE topic = 'cdc.ins_order'),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM records),
images AS (
  SELECT broker_ts,
         json_extract_string(j, '$.data[0].order_id') AS order_id,
         json_extract_string(j, '$.data[0].user_id') AS user_id,
         json_extract_string(j, '$.data[0].policy_id') AS policy_id,
         json_extract_string(j, '$.data[0].tmobile') AS tmobile
  FROM objects
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') IS NOT NULL
    AND upper(json_extract_string(j, '$.type')) <> 'DELETE'
    AND json_type(json_extract(j, '$.data')) = 'ARRAY'
    AND json_type(json_extract(j, '$.data[0]')) = 'OBJECT')
SELECT order_id AS "orderID", user_id AS "userID", policy_id AS "policyID",
       substr(tmobile, 1, 7) AS tmobile,
       strftime(make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 30000000
                               + 30000000 + 28800000000), '%Y-%m-%d %H:%M:%S') AS create_time
FROM images
WHERE order_id IS NOT NULL AND order_id <> '' AND policy_id IS NOT NULL AND policy_id <> ''
  AND tmobile IS NOT NULL AND length(tmobile) = 11
