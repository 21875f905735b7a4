-- Every version of the counter hash: after each non-empty 30-second window, all keys known by then.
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
save AS (
  SELECT DISTINCT field, value FROM counter_snapshots
  WHERE hash_key = 'dash:change-count'
    AND saved_at = (SELECT max(saved_at) FROM counter_snapshots WHERE hash_key = 'dash:change-count')),
seed AS (
  SELECT field AS databasename,
         coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$') THEN trim(value) END AS BIGINT), 0) AS seed,
         (SELECT TRY_CAST(value AS DATE) FROM save WHERE field = 'date') AS date
  FROM save WHERE field <> 'date'),
known AS (
  SELECT databasename, min(window_us) AS first_us FROM (
    SELECT databasename, window_us FROM per_window
    UNION ALL SELECT databasename, 0 FROM seed
    UNION ALL SELECT unnest(['dx-ins_user', 'dx-ins_order', 'dx-ins_ware', 'dx-ins_cms']), 0)
  GROUP BY databasename),
grid AS (
  SELECT w.date, w.window_us, k.databasename, coalesce(p.n, 0) AS n
  FROM (SELECT DISTINCT date, window_us FROM per_window) w JOIN known k ON k.first_us <= w.window_us
  LEFT JOIN per_window p ON p.date = w.date AND p.window_us = w.window_us AND p.databasename = k.databasename),
fields AS (
  SELECT g.window_us, g.databasename AS field,
         CAST(CAST(sum(n) OVER (PARTITION BY g.date, g.databasename ORDER BY g.window_us) + coalesce(s.seed, 0) AS BIGINT) AS VARCHAR) AS value
  FROM grid g LEFT JOIN seed s ON s.date = g.date AND s.databasename = g.databasename
  UNION ALL SELECT DISTINCT window_us, 'date', CAST(date AS VARCHAR) FROM per_window)
SELECT to_timestamp((window_us + 30000000) / 1000000) AS saved_at, 'dash:change-count' AS hash_key, field, value FROM fields
