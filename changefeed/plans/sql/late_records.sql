-- Records whose broker time lies behind that of a record at a lower offset of the same partition.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts FROM binlog_messages),
ordered AS (
  SELECT *, max(broker_ts) OVER (
           PARTITION BY topic, kafka_partition ORDER BY kafka_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM records)
SELECT *, (epoch_us(latest_before) - epoch_us(broker_ts)) // 1000 AS lag_ms
FROM ordered WHERE broker_ts < latest_before
