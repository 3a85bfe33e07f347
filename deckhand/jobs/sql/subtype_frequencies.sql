-- Distinct cards of the last day per subtype.
WITH last_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS rn
    FROM card_snapshots
    WHERE id IS NOT NULL AND run_day = (SELECT max(run_day) FROM card_snapshots))
  WHERE rn = 1),
s AS (SELECT id, unnest(subtypes) AS subtype FROM last_cards)
SELECT subtype, count(DISTINCT id) AS cards FROM s WHERE subtype IS NOT NULL GROUP BY subtype
