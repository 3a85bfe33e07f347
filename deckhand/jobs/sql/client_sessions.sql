-- Sessions per client separated by more than 30 minutes without a request.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
r AS (SELECT *, CASE WHEN route = '/cards/:name' THEN nullif(lower(regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '') END AS nterm,
             lag(requested_at) OVER (PARTITION BY client_id ORDER BY requested_at, request_id) AS prev_at
      FROM reqs),
g AS (SELECT *, sum(CASE WHEN prev_at IS NULL OR requested_at - prev_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY client_id ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM r)
SELECT client_id, timezone('UTC', min(requested_at)) AS session_start, timezone('UTC', max(requested_at)) AS session_end,
       count(*) AS requests, count(*) FILTER (WHERE route = '/cards/:name') AS searches,
       count(DISTINCT nterm) AS distinct_terms
FROM g GROUP BY client_id, sid
