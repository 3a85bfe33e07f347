-- The 20 artists credited on the most distinct cards of the last day.
WITH last_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS rn
    FROM card_snapshots
    WHERE id IS NOT NULL AND run_day = (SELECT max(run_day) FROM card_snapshots))
  WHERE rn = 1),
a AS (SELECT id, trim(unnest(string_split(artist, ' & '))) AS artist FROM last_cards WHERE artist IS NOT NULL),
c AS (SELECT artist, count(DISTINCT id) AS cards FROM a WHERE artist IS NOT NULL AND artist <> '' GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY cards DESC, artist COLLATE C) AS INTEGER) AS rank, artist, cards
FROM c ORDER BY cards DESC, artist COLLATE C LIMIT 20
