-- Catalog rows of 2026-10-30: every snapshot row, values as stored.
SELECT id, name, artist, type, manaCost, rarity,
       2026 AS partition_year, 10 AS partition_month, 30 AS partition_day
FROM card_snapshots
WHERE run_day = DATE '2026-10-30'
