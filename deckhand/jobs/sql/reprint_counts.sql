-- Printings, sets and artists per name on the last day.
WITH last_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS rn
    FROM card_snapshots
    WHERE id IS NOT NULL AND run_day = (SELECT max(run_day) FROM card_snapshots))
  WHERE rn = 1)
SELECT name, count(DISTINCT id) AS printings, count(DISTINCT "set") AS sets,
       count(DISTINCT CASE WHEN artist <> '' THEN artist END) AS artists
FROM last_cards WHERE name IS NOT NULL AND name <> ''
GROUP BY name
