-- Why each attempt's response is usable or not.
WITH log AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages),
r AS (SELECT fetch_id, run_day, url, body,
        CASE WHEN status IS NULL THEN 'timeout'
             WHEN status <> 200 THEN 'http_error'
             WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
             WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
             WHEN json_type(body, '$.cards') IS NULL OR json_type(body, '$.cards') = 'NULL' THEN 'no_cards'
             WHEN json_type(body, '$.cards') <> 'ARRAY' THEN 'no_cards'
             WHEN json_array_length(body, '$.cards') = 0 THEN 'empty'
             ELSE 'ok' END AS reason
      FROM log)
SELECT fetch_id, run_day, url, reason,
       CASE WHEN reason IN ('ok', 'empty') THEN CAST(json_array_length(body, '$.cards') AS INTEGER) END AS n_elements
FROM r
