-- Curated values longer than their serving width after cutting trailing spaces.
WITH c AS (
  SELECT run_day, coalesce(name, '') AS name,
       coalesce(array_to_string(subtypes, ', '), '') AS subtypes,
       coalesce(text, '') AS text, coalesce(artist, '') AS artist, coalesce(rarity, '') AS rarity,
       imageUrl
  FROM card_snapshots
  WHERE imageUrl IS NOT NULL AND imageUrl <> ''),
v AS (
  SELECT run_day, 'name' AS "column", 255 AS width, name AS value FROM c
  UNION ALL SELECT run_day, 'subtypes', 255, subtypes FROM c
  UNION ALL SELECT run_day, 'artist', 255, artist FROM c
  UNION ALL SELECT run_day, 'rarity', 50, rarity FROM c
  UNION ALL SELECT run_day, 'imageurl', 255, imageUrl FROM c)
SELECT run_day, "column", CAST(length(value) AS INTEGER) AS length, value
FROM v
WHERE length(rtrim(value, ' ')) > width
