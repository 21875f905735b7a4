-- Every record with its first failing order-path test, or none when kept.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM binlog_messages),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM records),
tested AS (
  SELECT topic, kafka_partition, kafka_offset,
    CASE
      WHEN j IS NULL THEN 'not_object'
      WHEN json_extract_string(j, '$.type') IS NULL THEN 'no_type'
      WHEN upper(json_extract_string(j, '$.type')) = 'DELETE' THEN 'delete'
      WHEN coalesce(json_type(json_extract(j, '$.data')), '') <> 'ARRAY'
        OR coalesce(json_type(json_extract(j, '$.data[0]')), '') <> 'OBJECT' THEN 'no_image'
      WHEN json_extract_string(j, '$.data[0].order_id') IS NULL
        OR json_extract_string(j, '$.data[0].order_id') = ''
        OR json_extract_string(j, '$.data[0].policy_id') IS NULL
        OR json_extract_string(j, '$.data[0].policy_id') = ''
        OR json_extract_string(j, '$.data[0].tmobile') IS NULL
        OR length(json_extract_string(j, '$.data[0].tmobile')) <> 11 THEN 'incomplete'
    END AS reason
  FROM objects)
SELECT topic, kafka_partition, kafka_offset, reason IS NULL AS kept, reason FROM tested
