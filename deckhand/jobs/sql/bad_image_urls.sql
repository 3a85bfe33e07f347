-- Served rows whose image link is not an http(s) address or holds white space.
SELECT DISTINCT run_day, id, imageUrl
FROM card_snapshots
WHERE imageUrl IS NOT NULL AND imageUrl <> ''
  AND (NOT (starts_with(imageUrl, 'http://') OR starts_with(imageUrl, 'https://'))
       OR regexp_matches(imageUrl, '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]'))
