-- Cards of the last day by converted cost and number of colours.
WITH last_cards AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS rn
    FROM card_snapshots
    WHERE id IS NOT NULL AND run_day = (SELECT max(run_day) FROM card_snapshots))
  WHERE rn = 1)
SELECT cmc,
       CAST(CASE WHEN colors IS NULL THEN NULL
                 ELSE length(list_distinct(list_filter(colors, lambda x: x IS NOT NULL))) END AS INTEGER) AS colour_count,
       count(DISTINCT id) AS cards
FROM last_cards GROUP BY ALL
