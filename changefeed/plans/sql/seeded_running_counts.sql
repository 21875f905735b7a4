-- Running day counts continued from the latest save of the earlier hash version on its own date.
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
  SELECT date, window_us, databasename, count(*) AS n FROM countable GROUP BY ALL),
running AS (
  SELECT date, window_us, databasename,
         sum(n) OVER (PARTITION BY date, databasename ORDER BY window_us) AS count
  FROM per_window),
save AS (
  SELECT DISTINCT field, value FROM counter_snapshots
  WHERE hash_key = 'dash:change-count:v0'
    AND saved_at = (SELECT max(saved_at) FROM counter_snapshots WHERE hash_key = 'dash:change-count:v0')),
seed AS (
  SELECT field AS databasename,
         coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$') THEN trim(value) END AS BIGINT), 0) AS seed,
         (SELECT TRY_CAST(value AS DATE) FROM save WHERE field = 'date') AS date
  FROM save WHERE field <> 'date')
SELECT r.date, to_timestamp(r.window_us / 1000000) AS window_start, r.databasename,
       CAST(r.count + coalesce(s.seed, 0) AS BIGINT) AS count
FROM running r LEFT JOIN seed s ON r.date = s.date AND r.databasename = s.databasename
