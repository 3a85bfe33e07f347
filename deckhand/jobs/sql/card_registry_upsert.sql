-- Every card ever listed with the fields of its last listed day.
WITH day_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_day, id ORDER BY page, pos) AS rn
    FROM card_snapshots WHERE id IS NOT NULL)
  WHERE rn = 1)
SELECT id, arg_max_null(name, run_day) AS name, arg_max_null(text, run_day) AS text, arg_max_null(artist, run_day) AS artist,
       arg_max_null(rarity, run_day) AS rarity, arg_max_null(imageUrl, run_day) AS imageUrl, arg_max_null(type, run_day) AS type,
       arg_max_null(manaCost, run_day) AS manaCost, min(run_day) AS first_seen, max(run_day) AS last_seen,
       CAST(count(DISTINCT run_day) AS INTEGER) AS days_listed,
       max(run_day) = (SELECT max(run_day) FROM card_snapshots) AS listed
FROM day_cards GROUP BY id
