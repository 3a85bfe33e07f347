-- Curated rows of 2026-10-30 against the previous run day, as multisets.
WITH prev AS (SELECT max(run_day) AS d FROM card_snapshots WHERE run_day < DATE '2026-10-30'),
c AS (
  SELECT run_day, coalesce(name, '') AS name,
       coalesce(array_to_string(subtypes, ', '), '') AS subtypes,
       coalesce(text, '') AS text, coalesce(artist, '') AS artist, coalesce(rarity, '') AS rarity,
       imageUrl
  FROM card_snapshots
  WHERE imageUrl IS NOT NULL AND imageUrl <> ''),
b AS (SELECT name, subtypes, text, artist, rarity, imageUrl, count(*) AS n FROM c WHERE run_day = (SELECT d FROM prev) GROUP BY ALL),
a AS (SELECT name, subtypes, text, artist, rarity, imageUrl, count(*) AS n FROM c WHERE run_day = DATE '2026-10-30' GROUP BY ALL)
SELECT coalesce(a.name, b.name) AS name, coalesce(a.subtypes, b.subtypes) AS subtypes, coalesce(a.text, b.text) AS text,
       coalesce(a.artist, b.artist) AS artist, coalesce(a.rarity, b.rarity) AS rarity, coalesce(a.imageUrl, b.imageUrl) AS imageUrl,
       coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after
FROM a FULL OUTER JOIN b
  ON a.name = b.name AND a.subtypes = b.subtypes AND a.text = b.text AND a.artist = b.artist
 AND a.rarity = b.rarity AND a.imageUrl = b.imageUrl
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
