-- For every search term, the terms most often searched in the same client session.
WITH requests AS (
  SELECT DISTINCT request_id, client_id, requested_at, route, term FROM search_requests
), cut AS (
  SELECT *, CASE WHEN requested_at - lag(requested_at) OVER (PARTITION BY client_id ORDER BY requested_at, request_id)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM requests
), sessions AS (
  SELECT *, sum(starts) OVER (PARTITION BY client_id ORDER BY requested_at, request_id) AS session FROM cut
), terms AS (
  SELECT DISTINCT client_id, session,
    lower(regexp_replace(term, '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS term
  FROM sessions WHERE route = '/cards/:name' AND term IS NOT NULL
), pairs AS (
  SELECT a.term, b.term AS related, count(*) AS sessions
  FROM terms a JOIN terms b ON a.client_id = b.client_id AND a.session = b.session AND a.term <> b.term
  WHERE a.term <> '' AND b.term <> ''
  GROUP BY ALL
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY sessions DESC, related) AS INTEGER) AS rank, related, sessions
FROM pairs QUALIFY rank <= 5
