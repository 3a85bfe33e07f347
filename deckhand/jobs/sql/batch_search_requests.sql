-- Every logged name search replayed against the serving rows of its day.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
s AS (SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS day, coalesce(lower(regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '') AS nterm
      FROM reqs WHERE route = '/cards/:name'),
snapdays AS (SELECT DISTINCT run_day FROM card_snapshots),
names AS (SELECT run_day, lower(coalesce(name, '')) AS lname FROM card_snapshots WHERE imageUrl IS NOT NULL AND imageUrl <> ''),
sd AS (SELECT s.request_id, s.client_id, s.nterm, (SELECT max(run_day) FROM snapdays d WHERE d.run_day <= s.day) AS snap FROM s),
pat AS (SELECT *, regexp_replace('%' || nterm || '%', '(?s)(\\[%_\\])|\\(.)', '\1\2', 'g') AS p FROM sd),
m AS (SELECT request_id, client_id, nterm, nterm = '' AS rejected,
             CASE WHEN nterm = '' THEN 0 ELSE (SELECT count(*) FROM names n WHERE n.run_day = pat.snap AND n.lname LIKE pat.p ESCAPE '\') END AS matches
      FROM pat)
SELECT request_id, rejected, matches, CAST(least(matches, 102) AS INTEGER) AS returned FROM m
