-- Cards listed at more than one position on one run day.
SELECT run_day, id, CAST(count(DISTINCT (page, pos)) AS INTEGER) AS positions,
       list_sort(list_distinct(list(page))) AS pages
FROM card_snapshots
WHERE id IS NOT NULL
GROUP BY run_day, id
HAVING count(DISTINCT (page, pos)) > 1
