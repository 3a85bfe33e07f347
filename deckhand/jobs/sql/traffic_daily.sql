-- Requests, errors, clients and latency per day and route.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, route, count(*) AS requests,
       count(*) FILTER (WHERE status = 500) AS errors, count(DISTINCT client_id) AS clients,
       max(latency_ms) AS latency_max, avg(latency_ms) AS latency_mean
FROM reqs GROUP BY ALL
