-- Changes of each hour and database, and its busiest 30 seconds, the earliest of equal ones.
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
, per_window AS (
  SELECT window_us, window_us - window_us % 3600000000 AS hour_us, database, count(*) AS n FROM countable GROUP BY ALL)
SELECT to_timestamp(hour_us / 1000000) AS hour_start, database, CAST(sum(n) AS BIGINT) AS changes, max(n) AS peak,
       to_timestamp(min_by(window_us, (-n, window_us)) / 1000000) AS peak_start
FROM per_window GROUP BY hour_us, database
