-- Attempts that arrived a day or more after their run day.
WITH log AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages)
SELECT fetch_id, run_day, url, timezone('UTC', fetched_at) AS fetched_at,
       CAST(floor(date_diff('microsecond', CAST(run_day AS TIMESTAMP), timezone('UTC', fetched_at)) / 3600000000) AS INTEGER) AS hours_late
FROM log WHERE timezone('UTC', fetched_at) >= CAST(run_day AS TIMESTAMP) + INTERVAL 1 DAY
