-- The first 11 pages of every chain; a loop repeats its pages.
WITH RECURSIVE log AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages),
acc AS (
  SELECT * EXCLUDE (rn), status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM (
    SELECT *, row_number() OVER (PARTITION BY run_day, url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM log)
  WHERE rn = 1),
entries AS (
  SELECT c.run_day, c.start_url,
         CASE WHEN EXISTS (SELECT 1 FROM log l WHERE l.run_day = c.run_day AND l.url = c.start_url) THEN c.start_url
              ELSE coalesce((SELECT arg_max(l.url, (l.fetched_at, l.fetch_id)) FROM log l
                             WHERE l.run_day = c.run_day AND l.start_url = c.start_url AND l.page_no = 1), c.start_url) END AS url
  FROM (SELECT DISTINCT run_day, start_url FROM log) c),
walk AS (
  SELECT e.run_day, e.start_url, 1 AS position, e.url
  FROM entries e JOIN acc a ON a.run_day = e.run_day AND a.url = e.url
  UNION ALL
  SELECT w.run_day, w.start_url, w.position + 1, a.next_url
  FROM walk w JOIN acc a ON a.run_day = w.run_day AND a.url = w.url
  JOIN acc b ON b.run_day = w.run_day AND b.url = a.next_url
  WHERE a.ok AND a.next_url IS NOT NULL AND w.position < 11)
SELECT run_day, start_url, CAST(position AS INTEGER) AS position, url FROM walk
