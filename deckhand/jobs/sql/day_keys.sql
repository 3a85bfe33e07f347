-- Partition keys and storage names of every run day.
SELECT DISTINCT run_day,
       CAST(year(run_day) AS INTEGER) AS partition_year,
       CAST(month(run_day) AS INTEGER) AS partition_month,
       CAST(day(run_day) AS INTEGER) AS partition_day,
       strftime(run_day, '%Y/%m/%d') AS day_path,
       'cards_' || strftime(run_day, '%Y-%m-%d') || '.json' AS file_name
FROM card_snapshots
