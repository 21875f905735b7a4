-- Messages per plain database name in each 30-second window of broker time.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value FROM binlog_messages
  WHERE topic IN ('cdc.ins_user', 'cdc.ins_order', 'cdc.ins_ware', 'cdc.ins_cms')),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM records),
countable AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts,
         json_extract_string(j, '$.database') AS database,
         'dx-' || json_extract_string(j, '$.database') AS databasename,
         CAST(make_timestamp(epoch_us(broker_ts) + 28800000000) AS DATE) AS date,
         epoch_us(broker_ts) - epoch_us(broker_ts) % 30000000 AS window_us
  FROM objects WHERE j IS NOT NULL AND json_extract_string(j, '$.database') IS NOT NULL)
SELECT to_timestamp(window_us / 1000000) AS window_start,
       to_timestamp(window_us / 1000000 + 30) AS window_end,
       database, count(*) AS count
FROM countable GROUP BY window_us, database
