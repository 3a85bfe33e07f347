-- Cards added, removed or changed against the previous run day.
WITH day_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_day, id ORDER BY page, pos) AS rn
    FROM card_snapshots WHERE id IS NOT NULL)
  WHERE rn = 1),
days AS (SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS prev_day FROM (SELECT DISTINCT run_day FROM card_snapshots)),
cur AS (SELECT run_day, id, struct_pack(name := name, subtypes := subtypes, text := text, artist := artist, rarity := rarity, imageUrl := imageUrl, type := type, manaCost := manaCost, s := "set", number := number, cmc := cmc, colors := colors) AS c FROM day_cards),
x AS (SELECT d.run_day, c.id, c.c FROM days d JOIN cur c ON c.run_day = d.run_day WHERE d.prev_day IS NOT NULL),
y AS (SELECT d.run_day, c.id, c.c AS pc FROM days d JOIN cur c ON c.run_day = d.prev_day),
diff AS (
  SELECT coalesce(x.run_day, y.run_day) AS run_day, coalesce(x.id, y.id) AS id,
         CASE WHEN y.id IS NULL THEN 'added' WHEN x.id IS NULL THEN 'removed' ELSE 'changed' END AS change
  FROM x FULL OUTER JOIN y ON x.run_day = y.run_day AND x.id = y.id
  WHERE x.id IS NULL OR y.id IS NULL OR x.c IS DISTINCT FROM y.pc)
SELECT run_day, id, change FROM diff
