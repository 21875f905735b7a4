-- Per-day totals of the counted messages at or after the change-count group's committed positions.
WITH positions AS (
  SELECT topic, kafka_partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
  FROM consumer_commits WHERE group_id = 'change-count' GROUP BY ALL),
records AS (
  SELECT DISTINCT b.topic, b.kafka_partition, b.kafka_offset, b.broker_ts, b.value
  FROM binlog_messages b JOIN positions p ON b.topic = p.topic AND b.kafka_partition = p.kafka_partition
  WHERE b.topic IN ('cdc.ins_user', 'cdc.ins_order', 'cdc.ins_ware', 'cdc.ins_cms')
    AND b.kafka_offset >= p.position),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM records)
SELECT CAST(make_timestamp(epoch_us(broker_ts) + 28800000000) AS DATE) AS date,
       'dx-' || json_extract_string(j, '$.database') AS databasename, count(*) AS count
FROM objects WHERE j IS NOT NULL AND json_extract_string(j, '$.database') IS NOT NULL
GROUP BY ALL
