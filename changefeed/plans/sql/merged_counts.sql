-- Saved counters of the earlier hash version plus the messages counted on its date, over every key.
WITH save AS (
  SELECT DISTINCT field, value FROM counter_snapshots
  WHERE hash_key = 'dash:change-count:v0'
    AND saved_at = (SELECT max(saved_at) FROM counter_snapshots WHERE hash_key = 'dash:change-count:v0')),
save_date AS (SELECT TRY_CAST(max(value) FILTER (WHERE field = 'date') AS DATE) AS date FROM save),
counters AS (
  SELECT field AS databasename,
         coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$') THEN trim(value) END AS BIGINT), 0) AS count,
         value AS raw_value
  FROM save WHERE field <> 'date')
, countable AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value FROM binlog_messages
  WHERE topic IN ('cdc.ins_user', 'cdc.ins_order', 'cdc.ins_ware', 'cdc.ins_cms')),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM countable),
new_counts AS (
  SELECT 'dx-' || json_extract_string(j, '$.database') AS databasename, count(*) AS new
  FROM objects, save_date d
  WHERE j IS NOT NULL AND json_extract_string(j, '$.database') IS NOT NULL
    AND CAST(make_timestamp(epoch_us(broker_ts) + 28800000000) AS DATE) = d.date
  GROUP BY ALL)
SELECT databasename, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT databasename, count FROM counters UNION ALL SELECT databasename, new FROM new_counts)
GROUP BY databasename
