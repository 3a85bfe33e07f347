-- Names of the last day that differ only in case or surrounding spaces.
SELECT lower(trim(name)) AS folded, list_sort(list_distinct(list(name))) AS spellings, count(DISTINCT id) AS cards
FROM card_snapshots
WHERE run_day = (SELECT max(run_day) FROM card_snapshots) AND name IS NOT NULL AND name <> ''
GROUP BY lower(trim(name))
HAVING count(DISTINCT name) >= 2
