-- Counters of the live hash's latest save that the daily history lacks for the save's date.
WITH save AS (
  SELECT DISTINCT field, value FROM counter_snapshots
  WHERE hash_key = 'dash:change-count'
    AND saved_at = (SELECT max(saved_at) FROM counter_snapshots WHERE hash_key = 'dash:change-count')),
save_date AS (SELECT TRY_CAST(max(value) FILTER (WHERE field = 'date') AS DATE) AS date FROM save),
counters AS (
  SELECT field AS databasename,
         coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$') THEN trim(value) END AS BIGINT), 0) AS count,
         value AS raw_value
  FROM save WHERE field <> 'date')
SELECT 1 AS division, c.databasename, c.count, d.date
FROM counters c, save_date d
WHERE d.date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily_count_history h
                  WHERE h.division = 1 AND h.databasename = c.databasename AND h.date = d.date)
