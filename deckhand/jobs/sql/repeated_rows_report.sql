-- Snapshot rows landed more than once, identical in all columns.
SELECT run_day, page, pos, id, CAST(count(*) AS INTEGER) AS copies
FROM card_snapshots
GROUP BY run_day, page, pos, fetched_at, id, name, subtypes, text, artist, rarity, imageUrl, type, manaCost, "set", number, cmc, colors
HAVING count(*) > 1
