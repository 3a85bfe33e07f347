-- Searches that match hidden cards only, per hidden card that they match.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
s AS (SELECT request_id, client_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, coalesce(lower(regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '') AS nterm
      FROM reqs WHERE route = '/cards/:name'),
snapdays AS (SELECT DISTINCT run_day FROM card_snapshots),
asked AS (SELECT s.*, (SELECT max(run_day) FROM snapdays d WHERE d.run_day <= s.day) AS snap,
                 regexp_replace('%' || nterm || '%', '(?s)(\\[%_\\])|\\(.)', '\1\2', 'g') AS p
          FROM s WHERE nterm <> ''),
names AS (SELECT DISTINCT run_day, id, coalesce(name, '') AS name, lower(coalesce(name, '')) AS lname, coalesce(imageUrl, '') = '' AS hidden FROM card_snapshots),
terms AS (SELECT DISTINCT snap, p FROM asked),
visible AS (SELECT DISTINCT snap, p FROM terms t JOIN (SELECT DISTINCT run_day, lname FROM names WHERE NOT hidden) n ON n.run_day = t.snap AND n.lname LIKE t.p ESCAPE '\'),
lost AS (SELECT * FROM terms EXCEPT SELECT * FROM visible),
pairs AS (SELECT l.snap, l.p, n.id, n.name FROM lost l JOIN names n ON n.run_day = l.snap AND n.hidden AND n.id IS NOT NULL AND n.lname LIKE l.p ESCAPE '\')
SELECT id, name, count(*) AS requests, count(DISTINCT client_id) AS clients
FROM pairs JOIN asked USING (snap, p) GROUP BY id, name
