-- The ten most requested normalized terms of each day.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
s AS (SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS day, coalesce(lower(regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '') AS nterm
      FROM reqs WHERE route = '/cards/:name'),
c AS (SELECT day, nterm AS term, count(*) AS requests, count(DISTINCT client_id) AS clients
      FROM s WHERE nterm <> '' GROUP BY day, nterm),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, term COLLATE C) AS INTEGER) AS rank FROM c)
SELECT day, rank, term, requests, clients FROM r WHERE rank <= 10
