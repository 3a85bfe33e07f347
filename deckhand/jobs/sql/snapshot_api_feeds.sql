-- Cards of all feeds whose every page could be fetched, by following next links.
WITH RECURSIVE api AS (
  SELECT DISTINCT ON (url) url, nullif(regexp_extract(link, '<([^>]*)>[^<]*;\s*rel="next"', 1), '') AS next_url, body,
         coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM api_responses ORDER BY url, response_id DESC
), walk AS (
  SELECT DISTINCT url AS start_url, 1 AS page, url, [url] AS seen FROM api_responses WHERE is_start
  UNION ALL
  SELECT start_url, page + 1, next_url, list_append(seen, next_url)
  FROM walk JOIN api USING (url) WHERE ok AND next_url IS NOT NULL AND NOT list_contains(seen, next_url)
), pages AS (
  SELECT start_url, page, body, coalesce(ok, false) AS ok FROM walk LEFT JOIN api USING (url)
), elements AS (
  SELECT start_url, page, body, unnest(range(CAST(json_array_length(body, '$.cards') AS BIGINT))) AS pos
  FROM pages WHERE json_type(CASE WHEN ok THEN body END, '$.cards') = 'ARRAY'
    AND start_url NOT IN (SELECT start_url FROM pages WHERE NOT ok)
), cards AS (
  SELECT start_url, page, pos, json_transform(json_extract(body, '$.cards[' || pos || ']'),
    '{"id":"VARCHAR","name":"VARCHAR","subtypes":["VARCHAR"],"text":"VARCHAR","artist":"VARCHAR","rarity":"VARCHAR","imageUrl":"VARCHAR","type":"VARCHAR","manaCost":"VARCHAR"}') AS k
  FROM elements
)
SELECT start_url, CAST(page AS INTEGER) AS page, CAST(pos AS INTEGER) AS pos, k.id AS id, k.name AS name, k.subtypes AS subtypes,
       k.text AS text, k.artist AS artist, k.rarity AS rarity, k.imageUrl AS imageUrl, k.type AS type, k.manaCost AS manaCost
FROM cards
