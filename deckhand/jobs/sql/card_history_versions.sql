-- Versions: maximal runs of consecutive listed days with equal content.
WITH day_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_day, id ORDER BY page, pos) AS rn
    FROM card_snapshots WHERE id IS NOT NULL)
  WHERE rn = 1),
m AS (SELECT *, struct_pack(name := name, subtypes := subtypes, text := text, artist := artist, rarity := rarity, imageUrl := imageUrl, type := type, manaCost := manaCost, s := "set", number := number, cmc := cmc, colors := colors) AS c,
             lag(run_day) OVER (PARTITION BY id ORDER BY run_day) AS pd,
             lag(struct_pack(name := name, subtypes := subtypes, text := text, artist := artist, rarity := rarity, imageUrl := imageUrl, type := type, manaCost := manaCost, s := "set", number := number, cmc := cmc, colors := colors)) OVER (PARTITION BY id ORDER BY run_day) AS pc
      FROM day_cards),
n AS (SELECT *, sum(CASE WHEN pd IS NULL OR date_diff('day', pd, run_day) <> 1 OR c IS DISTINCT FROM pc THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY run_day ROWS UNBOUNDED PRECEDING) AS v
      FROM m)
SELECT id, min(run_day) AS valid_from, max(run_day) AS valid_to,
       arg_min_null(name, run_day) AS name, arg_min_null(subtypes, run_day) AS subtypes, arg_min_null(text, run_day) AS text,
       arg_min_null(artist, run_day) AS artist, arg_min_null(rarity, run_day) AS rarity, arg_min_null(imageUrl, run_day) AS imageUrl,
       arg_min_null(type, run_day) AS type, arg_min_null(manaCost, run_day) AS manaCost,
       max(run_day) = (SELECT max(run_day) FROM card_snapshots) AS is_current
FROM n GROUP BY id, v
