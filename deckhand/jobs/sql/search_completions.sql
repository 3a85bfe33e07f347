-- For every beginning of a search term that is part of a served card's name, the five most searched longer terms.
WITH asked AS (SELECT DISTINCT request_id, term FROM search_requests WHERE route = '/cards/:name' AND term IS NOT NULL),
terms AS (
  SELECT lower(regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS term,
         count(*) AS searches
  FROM asked GROUP BY 1
), names AS (
  SELECT DISTINCT lower(name) AS name FROM card_snapshots
  WHERE run_day = (SELECT max(run_day) FROM card_snapshots) AND imageUrl <> ''
), offered AS (
  SELECT * FROM terms t WHERE term <> '' AND EXISTS (SELECT 1 FROM names n WHERE contains(n.name, t.term))
), beginnings AS (
  SELECT substring(term, 1, k) AS beginning, term, searches FROM (SELECT *, unnest(range(1, length(term))) AS k FROM offered)
)
SELECT beginning, CAST(row_number() OVER (PARTITION BY beginning ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches
FROM beginnings QUALIFY rank <= 5
