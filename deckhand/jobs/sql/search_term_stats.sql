-- Requests, clients, raw spellings, first and last use and errors per normalized term.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
s AS (SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS day, coalesce(lower(regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '') AS nterm
      FROM reqs WHERE route = '/cards/:name')
SELECT nterm AS term, count(*) AS requests, count(DISTINCT client_id) AS clients, count(DISTINCT term) AS raw_variants,
       timezone('UTC', min(requested_at)) AS first_at, timezone('UTC', max(requested_at)) AS last_at,
       count(*) FILTER (WHERE status = 500) AS errors
FROM s GROUP BY nterm
