-- Located orders per UTC+8 business day and province: located rows, and distinct orders among them.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value
  FROM binlog_messages WHERE topic = 'cdc.ins_order'),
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
    AND json_type(json_extract(j, '$.data[0]')) = 'OBJECT')
SELECT CAST(make_timestamp(epoch_us(i.broker_ts) + 28800000000) AS DATE) AS date, d.province,
       count(*) AS located_rows, count(DISTINCT i.order_id) AS orders
FROM images i JOIN phone_regions d ON substr(i.tmobile, 1, 7) = d.phone
WHERE i.order_id <> '' AND i.policy_id <> '' AND length(i.tmobile) = 11
GROUP BY ALL
