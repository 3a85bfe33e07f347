-- Card elements of every accepted usable page.
WITH log AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages),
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
e AS (SELECT a.run_day, a.url, unnest(range(CAST(json_array_length(a.body, '$.cards') AS BIGINT))) AS element, a.body
      FROM acc a WHERE a.ok AND json_type(a.body, '$.cards') = 'ARRAY'),
c AS (SELECT run_day, url, element,
             json_transform(json_extract(body, '$.cards[' || element || ']'), '{"id":"VARCHAR","name":"VARCHAR","subtypes":["VARCHAR"],"text":"VARCHAR","artist":"VARCHAR","rarity":"VARCHAR","imageUrl":"VARCHAR","type":"VARCHAR","manaCost":"VARCHAR"}') AS k
      FROM e)
SELECT run_day, url, CAST(element AS INTEGER) AS element, k.id AS id, k.name AS name, k.subtypes AS subtypes,
       k.text AS text, k.artist AS artist, k.rarity AS rarity, k.imageUrl AS imageUrl, k.type AS type, k.manaCost AS manaCost
FROM c
