-- What the daily flow lands, drops, curates and rejects per run day.
WITH c AS (
  SELECT run_day, coalesce(name, '') AS name,
       coalesce(array_to_string(subtypes, ', '), '') AS subtypes,
       coalesce(text, '') AS text, coalesce(artist, '') AS artist, coalesce(rarity, '') AS rarity,
       imageUrl
  FROM card_snapshots
  WHERE imageUrl IS NOT NULL AND imageUrl <> ''),
o AS (
  SELECT run_day, count(*) FILTER (WHERE length(rtrim(name, ' ')) > 255 OR length(rtrim(subtypes, ' ')) > 255
        OR length(rtrim(artist, ' ')) > 255 OR length(rtrim(rarity, ' ')) > 50
        OR length(rtrim(imageUrl, ' ')) > 255) AS overlong
  FROM c GROUP BY run_day),
d AS (
  SELECT run_day, count(DISTINCT page) AS pages, count(*) AS raw_rows,
         count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(*) FILTER (WHERE imageUrl IS NULL OR imageUrl = '') AS imageless,
         count(*) FILTER (WHERE imageUrl IS NOT NULL AND imageUrl <> '') AS curated
  FROM card_snapshots GROUP BY run_day)
SELECT d.run_day, pages, raw_rows, null_ids, imageless, curated,
       coalesce(overlong, 0) AS overlong, coalesce(overlong, 0) = 0 AS publishable
FROM d LEFT JOIN o USING (run_day)
