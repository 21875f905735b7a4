-- Located orders of the records at or after the order-location group's committed positions.
WITH positions AS (
  SELECT topic, kafka_partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
  FROM consumer_commits WHERE group_id = 'order-location' GROUP BY ALL),
records AS (
  SELECT DISTINCT b.topic, b.kafka_partition, b.kafka_offset, b.broker_ts, b.value
  FROM binlog_messages b JOIN positions p ON b.topic = p.topic AND b.kafka_partition = p.kafka_partition
  WHERE b.topic = 'cdc.ins_order' AND b.kafka_offset >= p.position),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM records),
images AS (
  SELECT broker_ts,
         json_extract_string(j, '$.data[0].order_id') AS order_id,
         json_extract_string(j, '$.data[0].policy_id') AS policy_id,
         json_extract_string(j, '$.data[0].tmobile') AS tmobile
  FROM objects
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') IS NOT NULL
    AND upper(json_extract_string(j, '$.type')) <> 'DELETE'
    AND json_type(json_extract(j, '$.data')) = 'ARRAY'
    AND json_type(json_extract(j, '$.data[0]')) = 'OBJECT'),
orders AS (
  SELECT order_id, policy_id, substr(tmobile, 1, 7) AS prefix,
         strftime(make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 30000000
                                 + 30000000 + 28800000000), '%Y-%m-%d %H:%M:%S') AS create_time
  FROM images
  WHERE order_id IS NOT NULL AND order_id <> '' AND policy_id IS NOT NULL AND policy_id <> ''
    AND tmobile IS NOT NULL AND length(tmobile) = 11)
SELECT o.order_id, o.policy_id, d.province, d.city, o.create_time
FROM orders o JOIN phone_regions d ON o.prefix = d.phone
