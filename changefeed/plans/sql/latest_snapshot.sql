-- The latest save of each hash key as counter rows with the save's date.
WITH latest AS (
  SELECT DISTINCT s.hash_key, s.field, s.value
  FROM counter_snapshots s
  JOIN (SELECT hash_key, max(saved_at) AS saved_at FROM counter_snapshots GROUP BY hash_key) m
    ON s.hash_key = m.hash_key AND s.saved_at = m.saved_at),
dates AS (
  SELECT hash_key, TRY_CAST(max(value) FILTER (WHERE field = 'date') AS DATE) AS date FROM latest GROUP BY hash_key)
SELECT l.hash_key, d.date, l.field AS databasename,
       TRY_CAST(CASE WHEN regexp_matches(trim(l.value), '^[+-]?[0-9]+$') THEN trim(l.value) END AS BIGINT) AS count,
       l.value AS raw_value
FROM latest l JOIN dates d ON l.hash_key = d.hash_key
WHERE l.field <> 'date'
