-- Counters a cold start on 2026-06-01 resumes from: a same-day save's counters, else the shown keys at zero.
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
SELECT c.databasename, c.count FROM counters c, save_date d WHERE d.date = DATE '2026-06-01'
UNION ALL
SELECT k.databasename, 0 AS count
FROM (VALUES ('dx-ins_user'), ('dx-ins_order'), ('dx-ins_ware'), ('dx-ins_cms')) k(databasename), save_date d
WHERE d.date IS NULL OR d.date <> DATE '2026-06-01'
