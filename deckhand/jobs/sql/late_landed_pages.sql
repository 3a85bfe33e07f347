-- Snapshot pages that arrived a day or more after their run day.
WITH p AS (
  SELECT run_day, page, min(timezone('UTC', fetched_at)) AS arrived, count(*) AS rows
  FROM card_snapshots GROUP BY run_day, page)
SELECT run_day, page, arrived,
       CAST(floor(date_diff('microsecond', CAST(run_day AS TIMESTAMP), arrived) / 3600000000) AS INTEGER) AS hours_late,
       rows
FROM p
WHERE arrived >= CAST(run_day AS TIMESTAMP) + INTERVAL 1 DAY
