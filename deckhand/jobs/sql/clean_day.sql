-- Curated rows of 2026-10-30.
SELECT coalesce(name, '') AS name,
       coalesce(array_to_string(subtypes, ', '), '') AS subtypes,
       coalesce(text, '') AS text, coalesce(artist, '') AS artist, coalesce(rarity, '') AS rarity,
       imageUrl
FROM card_snapshots
WHERE run_day = DATE '2026-10-30' AND imageUrl IS NOT NULL AND imageUrl <> ''
