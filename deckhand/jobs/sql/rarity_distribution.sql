-- Rows and distinct cards per raw rarity and run day.
SELECT run_day, rarity, count(*) AS rows, count(DISTINCT id) AS cards
FROM card_snapshots GROUP BY run_day, rarity
