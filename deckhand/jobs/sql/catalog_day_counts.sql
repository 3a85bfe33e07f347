-- Catalog rows, ids and nameless rows per day from 2026-10-10 to 2026-10-19.
SELECT CAST(year(run_day) AS INTEGER) AS partition_year,
       CAST(month(run_day) AS INTEGER) AS partition_month,
       CAST(day(run_day) AS INTEGER) AS partition_day,
       count(*) AS rows, count(DISTINCT id) AS ids,
       count(*) FILTER (WHERE name IS NULL) AS no_name
FROM card_snapshots
WHERE run_day BETWEEN DATE '2026-10-10' AND DATE '2026-10-19'
GROUP BY ALL
