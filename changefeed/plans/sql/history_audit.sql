-- Closed days' counts that the daily history lacks, repeats or misstates.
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
, shown AS (SELECT unnest(['dx-ins_user', 'dx-ins_order', 'dx-ins_ware', 'dx-ins_cms']) AS databasename),
closed AS (SELECT DISTINCT date FROM countable WHERE date < (SELECT max(date) FROM countable)),
archive AS (
  SELECT date, databasename, list_sort(list(count)) AS archived FROM daily_count_history
  WHERE division = 1 GROUP BY date, databasename),
considered AS (
  SELECT date, databasename FROM countable UNION SELECT date, databasename FROM closed, shown
  UNION SELECT date, databasename FROM archive),
compared AS (
  SELECT c.date, c.databasename, (SELECT count(*) FROM countable k WHERE k.date = c.date AND k.databasename = c.databasename) AS recount,
         coalesce(a.archived, []) AS archived
  FROM considered c LEFT JOIN archive a ON a.date = c.date AND a.databasename = c.databasename
  WHERE c.date IN (SELECT date FROM closed))
SELECT * FROM compared WHERE archived <> [recount]
