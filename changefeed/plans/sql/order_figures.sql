-- Orders, amount and share of each day, sales channel and product. An order counts once, as first seen.
WITH records AS (
  SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, value FROM binlog_messages
  WHERE topic = 'cdc.ins_order' AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
inserts AS (
  SELECT *, json_extract(value, '$.data') AS images FROM records
  WHERE value ->> '$.table' = 't_policy_user' AND upper(value ->> '$.type') = 'INSERT' AND json_type(value, '$.data') = 'ARRAY'),
images AS (
  SELECT kafka_partition, kafka_offset, broker_ts, i, json_extract(images, '$[' || i || ']') AS image
  FROM inserts, unnest(range(json_array_length(images)::BIGINT)) AS t(i)),
orders AS (
  SELECT image ->> '$.id' AS id, (broker_ts AT TIME ZONE 'UTC' + INTERVAL 8 HOUR)::DATE AS date, image ->> '$.channel' AS channel,
    image ->> '$.product_code' AS product, image ->> '$.premium' AS premium, broker_ts, kafka_partition, kafka_offset, i
  FROM images WHERE json_type(image) = 'OBJECT' AND coalesce(image ->> '$.id', '') <> ''
    AND coalesce(image ->> '$.order_id', '') <> '' AND coalesce(image ->> '$.policy_id', '') <> ''),
firsts AS (
  SELECT date, channel, product, CASE WHEN regexp_full_match(premium, '-?[0-9]{1,20}(\.[0-9]{1,2})?') THEN premium::DECIMAL(38,2) ELSE 0 END AS amount
  FROM orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_ts, kafka_partition, kafka_offset, i) = 1),
panels AS (
  SELECT date, 'all' AS panel, NULL AS item, amount FROM firsts
  UNION ALL SELECT date, 'channel', channel, amount FROM firsts
  UNION ALL SELECT date, 'product', product, amount FROM firsts)
SELECT date, panel, item, count(*) AS orders, sum(amount)::DECIMAL(38,2) AS amount,
  count(*)::DOUBLE / any_value(of_day) AS share
FROM panels JOIN (SELECT date, count(*) AS of_day FROM firsts GROUP BY date) USING (date)
GROUP BY date, panel, item
