-- Search requests whose trimmed term carries %, _ or a backslash.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
t AS (SELECT request_id, regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS term FROM reqs WHERE route = '/cards/:name')
SELECT request_id, term, contains(term, '%') AS has_percent, contains(term, '_') AS has_underscore,
       contains(term, '\') AS has_backslash
FROM t WHERE term IS NOT NULL AND term <> '' AND (contains(term, '%') OR contains(term, '_') OR contains(term, '\'))
