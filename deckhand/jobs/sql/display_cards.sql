-- Serving rows of 2026-10-30 with the list's labels for empty values.
WITH c AS (
  SELECT coalesce(name, '') AS name,
       coalesce(array_to_string(subtypes, ', '), '') AS subtypes,
       coalesce(text, '') AS text, coalesce(artist, '') AS artist, coalesce(rarity, '') AS rarity,
       imageUrl
  FROM card_snapshots
  WHERE run_day = DATE '2026-10-30' AND imageUrl IS NOT NULL AND imageUrl <> '')
SELECT name,
       CASE WHEN subtypes = '' THEN 'Keine Angabe' ELSE subtypes END AS subtypes,
       CASE WHEN text = '' THEN 'Keine Beschreibung' ELSE text END AS text,
       CASE WHEN artist = '' THEN 'Unbekannt' ELSE artist END AS artist,
       CASE WHEN rarity = '' THEN 'Keine Angabe' ELSE rarity END AS rarity,
       imageUrl AS imageurl
FROM c
