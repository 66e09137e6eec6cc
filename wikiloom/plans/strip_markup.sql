-- Breaks and block ends to a space, list items to '- ', other tags to a space.
SELECT page_id,
       regexp_replace(regexp_replace(regexp_replace(html,
         '(?i)<br[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/?>|</(?:p|div|h[1-6]|li|tr|table|blockquote|td|th)>', ' ', 'g'),
         '(?i)<li[^>]*>', '- ', 'g'),
         '<[^>]+>', ' ', 'g') AS text
FROM pages
