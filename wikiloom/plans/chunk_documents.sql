-- 200-word windows with 40 words of overlap over every shared document.
WITH w AS (
  SELECT doc_id, source, regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+') AS ws FROM documents),
starts AS (
  SELECT doc_id, source, ws, unnest(range(0, greatest(len(ws) - 40, 1), 160)) AS s
  FROM w WHERE len(ws) > 0)
SELECT CAST(doc_id AS VARCHAR) || ':' || CAST(s // 160 AS VARCHAR) AS chunk_id, doc_id,
       CAST(s // 160 AS INTEGER) AS chunk_index,
       coalesce(source, '') || '/' || CAST(doc_id AS VARCHAR) AS title,
       array_to_string(ws[s + 1 : s + 200], ' ') AS chunk_text
FROM starts
