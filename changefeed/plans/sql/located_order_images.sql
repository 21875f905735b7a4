-- Located orders from every row image of a qualifying change, numbered from 0.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value
  FROM binlog_messages WHERE topic = 'cdc.ins_order'),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM records),
qualified AS (
  SELECT broker_ts, json_extract(j, '$.data') AS data
  FROM objects
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') IS NOT NULL
    AND upper(json_extract_string(j, '$.type')) <> 'DELETE'
    AND json_type(json_extract(j, '$.data')) = 'ARRAY'
    AND json_array_length(json_extract(j, '$.data')) > 0),
all_objects AS (
  SELECT * FROM qualified
  WHERE list_bool_and([json_type(x) = 'OBJECT' FOR x IN json_extract(data, '$[*]')])),
images AS (
  SELECT broker_ts, i - 1 AS image_index,
         json_extract_string(data, '$[' || (i - 1) || '].order_id') AS order_id,
         json_extract_string(data, '$[' || (i - 1) || '].policy_id') AS policy_id,
         json_extract_string(data, '$[' || (i - 1) || '].tmobile') AS tmobile
  FROM all_objects, range(1, CAST(json_array_length(data) AS BIGINT) + 1) t(i)),
orders AS (
  SELECT order_id, policy_id, substr(tmobile, 1, 7) AS prefix, CAST(image_index AS INTEGER) AS image_index,
         strftime(make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 30000000
                                 + 30000000 + 28800000000), '%Y-%m-%d %H:%M:%S') AS create_time
  FROM images
  WHERE order_id IS NOT NULL AND order_id <> '' AND policy_id IS NOT NULL AND policy_id <> ''
    AND tmobile IS NOT NULL AND length(tmobile) = 11)
SELECT o.order_id, o.policy_id, d.province, d.city, o.create_time, o.image_index
FROM orders o JOIN phone_regions d ON o.prefix = d.phone
