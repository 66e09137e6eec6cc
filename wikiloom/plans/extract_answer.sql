-- The answer part of each assistant turn: after the last 'Answer:', trimmed.
SELECT conv_id, turn,
       regexp_replace(string_split(text, 'Answer:')[-1], '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS answer
FROM conversations WHERE role = 'assistant'
