-- Messages per key and business day over all topics, with zero rows for the shown keys on every active day.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value FROM binlog_messages),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM records),
countable AS (
  SELECT 'dx-' || json_extract_string(j, '$.database') AS databasename,
         CAST(make_timestamp(epoch_us(broker_ts) + 28800000000) AS DATE) AS date
  FROM objects WHERE j IS NOT NULL AND json_extract_string(j, '$.database') IS NOT NULL),
totals AS (SELECT date, databasename, count(*) AS count FROM countable GROUP BY ALL),
zeros AS (
  SELECT d.date, k.databasename, 0 AS count
  FROM (SELECT DISTINCT date FROM totals) d,
       (VALUES ('dx-ins_user'), ('dx-ins_order'), ('dx-ins_ware'), ('dx-ins_cms')) k(databasename)
  WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.date = d.date AND t.databasename = k.databasename))
SELECT 1 AS division, databasename, CAST(count AS BIGINT) AS count, date
FROM (SELECT * FROM totals UNION ALL SELECT * FROM zeros)
