-- Whitespace runs (and single tabs, LFs, no-break spaces) to one space, then
-- one whitespace character dropped at each end.
SELECT page_id,
       regexp_replace(regexp_replace(html, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2,}|[\t\n\x{a0}]', ' ', 'g'), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]$', '', 'g') AS text
FROM pages
