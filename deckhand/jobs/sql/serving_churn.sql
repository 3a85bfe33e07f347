-- Served rows and ids per run day, ids entering and leaving against the previous run day.
WITH days AS (SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS prev_day FROM (SELECT DISTINCT run_day FROM card_snapshots)),
served AS (SELECT * FROM card_snapshots WHERE imageUrl IS NOT NULL AND imageUrl <> ''),
ids AS (SELECT DISTINCT run_day, id FROM served WHERE id IS NOT NULL),
counts AS (SELECT run_day, count(*) AS served_rows, count(DISTINCT id) AS served_ids FROM served GROUP BY run_day)
SELECT d.run_day, coalesce(c.served_rows, 0) AS served_rows, coalesce(c.served_ids, 0) AS served_ids,
       CASE WHEN d.prev_day IS NULL THEN 0 ELSE (SELECT count(*) FROM ids a WHERE a.run_day = d.run_day
            AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.run_day = d.prev_day AND b.id = a.id)) END AS entered,
       CASE WHEN d.prev_day IS NULL THEN 0 ELSE (SELECT count(*) FROM ids b WHERE b.run_day = d.prev_day
            AND NOT EXISTS (SELECT 1 FROM ids a WHERE a.run_day = d.run_day AND a.id = b.id)) END AS "left"
FROM days d LEFT JOIN counts c USING (run_day)
