-- Times of more than an hour without a countable message of a database; the end is null where it lasts.
WITH objects AS (
  SELECT broker_ts, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM binlog_messages
  WHERE topic IN ('cdc.ins_user', 'cdc.ins_order', 'cdc.ins_ware', 'cdc.ins_cms')),
times AS (
  SELECT DISTINCT json_extract_string(j, '$.database') AS database, broker_ts
  FROM objects WHERE json_extract_string(j, '$.database') IS NOT NULL),
gaps AS (
  SELECT database, broker_ts AS silent_from,
         lead(broker_ts) OVER (PARTITION BY database ORDER BY broker_ts) AS silent_to,
         max(broker_ts) OVER () AS latest
  FROM times)
SELECT database, silent_from, silent_to FROM gaps
WHERE epoch_us(coalesce(silent_to, latest)) - epoch_us(silent_from) > 3600000000
