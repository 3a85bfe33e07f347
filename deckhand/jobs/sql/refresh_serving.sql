-- Serving table published from the curated rows of 2026-10-30.
WITH c AS (
  SELECT coalesce(name, '') AS name,
       coalesce(array_to_string(subtypes, ', '), '') AS subtypes,
       coalesce(text, '') AS text, coalesce(artist, '') AS artist, coalesce(rarity, '') AS rarity,
       imageUrl
  FROM card_snapshots
  WHERE run_day = DATE '2026-10-30' AND imageUrl IS NOT NULL AND imageUrl <> '')
SELECT CASE WHEN length(name) > 255 AND length(rtrim(name, ' ')) <= 255 THEN substr(name, 1, 255) ELSE name END AS name,
       CASE WHEN length(subtypes) > 255 AND length(rtrim(subtypes, ' ')) <= 255 THEN substr(subtypes, 1, 255) ELSE subtypes END AS subtypes,
       text,
       CASE WHEN length(artist) > 255 AND length(rtrim(artist, ' ')) <= 255 THEN substr(artist, 1, 255) ELSE artist END AS artist,
       CASE WHEN length(rarity) > 50 AND length(rtrim(rarity, ' ')) <= 50 THEN substr(rarity, 1, 50) ELSE rarity END AS rarity,
       CASE WHEN length(imageUrl) > 255 AND length(rtrim(imageUrl, ' ')) <= 255 THEN substr(imageUrl, 1, 255) ELSE imageUrl END AS imageurl
FROM c
