-- Cards whose image appears on a day after a listed day without one.
WITH day_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_day, id ORDER BY page, pos) AS rn
    FROM card_snapshots WHERE id IS NOT NULL)
  WHERE rn = 1),
f AS (SELECT id, run_day, imageUrl, imageUrl IS NOT NULL AND imageUrl <> '' AS imaged,
             lag(imageUrl IS NOT NULL AND imageUrl <> '') OVER (PARTITION BY id ORDER BY run_day) AS was
      FROM day_cards)
SELECT id, run_day, imageUrl AS image_url FROM f WHERE imaged AND was = false
