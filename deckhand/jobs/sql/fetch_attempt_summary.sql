-- Attempts, failures, retries and timing per chain and run day.
WITH log AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages),
u AS (SELECT run_day, start_url, url, count(*) AS n FROM log GROUP BY ALL)
SELECT l.run_day, l.start_url, count(*) AS attempts, count(DISTINCT l.url) AS urls,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       (SELECT count(*) FROM u WHERE u.run_day = l.run_day AND u.start_url = l.start_url AND u.n > 1) AS retried_urls,
       timezone('UTC', min(fetched_at)) AS first_at, timezone('UTC', max(fetched_at)) AS last_at,
       sum(elapsed_ms) AS total_ms
FROM log l GROUP BY l.run_day, l.start_url
