-- Closed days' totals (with zero rows for shown keys) that the daily history lacks.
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
, closed AS (
  SELECT DISTINCT date FROM countable WHERE date < (SELECT max(date) FROM countable)),
totals AS (
  SELECT date, databasename, count(*) AS count FROM countable WHERE date IN (SELECT date FROM closed) GROUP BY ALL),
zeros AS (
  SELECT c.date, k.databasename, 0 AS count
  FROM closed c, (VALUES ('dx-ins_user'), ('dx-ins_order'), ('dx-ins_ware'), ('dx-ins_cms')) k(databasename)
  WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.date = c.date AND t.databasename = k.databasename)),
rows AS (SELECT * FROM totals UNION ALL SELECT * FROM zeros)
SELECT 1 AS division, databasename, CAST(count AS BIGINT) AS count, date FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM daily_count_history h
                  WHERE h.division = 1 AND h.databasename = r.databasename AND h.date = r.date)
