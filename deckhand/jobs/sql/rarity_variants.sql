-- Raw rarity spellings with their standard name.
SELECT rarity AS raw,
       CASE lower(trim(rarity))
         WHEN 'common' THEN 'Common' WHEN 'uncommon' THEN 'Uncommon' WHEN 'rare' THEN 'Rare'
         WHEN 'mythic rare' THEN 'Mythic Rare' WHEN 'special' THEN 'Special' WHEN 'basic land' THEN 'Basic Land'
       END AS standard,
       count(*) AS rows, count(DISTINCT id) AS cards
FROM card_snapshots GROUP BY rarity
