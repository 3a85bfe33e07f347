-- Active, first-time and returning clients per day.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
a AS (SELECT DISTINCT client_id, CAST(timezone('UTC', requested_at) AS DATE) AS day FROM reqs),
f AS (SELECT client_id, min(day) AS first_day FROM a GROUP BY client_id)
SELECT day, count(*) AS active, count(*) FILTER (WHERE day = first_day) AS new,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM a JOIN f USING (client_id) GROUP BY day
