-- Snapshot rows without an image.
SELECT run_day, page, pos, id, name,
       CASE WHEN imageUrl IS NULL THEN 'null' ELSE 'empty' END AS reason
FROM card_snapshots
WHERE imageUrl IS NULL OR imageUrl = ''
