-- The fetch log with one row per attempt.
SELECT DISTINCT ON (fetch_id) fetch_id, run_day, start_url, page_no, url, status,
       timezone('UTC', fetched_at) AS fetched_at, elapsed_ms, next_url, body
FROM feed_pages
