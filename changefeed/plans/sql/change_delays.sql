-- How long changes take from the source database to the broker, by source table and UTC hour.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value FROM binlog_messages),
objects AS (
  SELECT broker_ts, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM records),
delays AS (
  SELECT json_extract_string(j, '$.database') AS database, json_extract_string(j, '$.table') AS table_name,
         date_trunc('hour', broker_ts) AS hour_start,
         epoch_ms(broker_ts) - CAST(json_extract_string(j, '$.es') AS BIGINT) AS delay
  FROM objects
  WHERE json_type(j, '$.es') IN ('BIGINT', 'UBIGINT')
    AND regexp_full_match(json_extract_string(j, '$.es'), '-?[0-9]{1,15}')
    AND json_extract_string(j, '$.database') IS NOT NULL AND json_extract_string(j, '$.table') IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY database, table_name, hour_start ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY database, table_name, hour_start) AS total
  FROM delays)
SELECT database, table_name, hour_start, count(*) AS changes,
       min(delay) FILTER (100 * place >= 50 * total) AS p50_ms,
       min(delay) FILTER (100 * place >= 95 * total) AS p95_ms,
       min(delay) FILTER (100 * place >= 99 * total) AS p99_ms,
       max(delay) AS max_ms
FROM ranked GROUP BY ALL
