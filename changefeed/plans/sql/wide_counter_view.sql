-- The shown keys' running day totals side by side after each non-empty 30-second window.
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
  SELECT date, window_us,
         count(*) FILTER (WHERE databasename = 'dx-ins_user') AS u,
         count(*) FILTER (WHERE databasename = 'dx-ins_order') AS o,
         count(*) FILTER (WHERE databasename = 'dx-ins_ware') AS w,
         count(*) FILTER (WHERE databasename = 'dx-ins_cms') AS c
  FROM countable GROUP BY ALL)
SELECT date, to_timestamp(window_us / 1000000) AS window_start,
       CAST(sum(u) OVER d AS BIGINT) AS dx_ins_user, CAST(sum(o) OVER d AS BIGINT) AS dx_ins_order,
       CAST(sum(w) OVER d AS BIGINT) AS dx_ins_ware, CAST(sum(c) OVER d AS BIGINT) AS dx_ins_cms
FROM per_window WINDOW d AS (PARTITION BY date ORDER BY window_us)
