-- The five documents whose vectors are closest to vector 0.
WITH q AS (SELECT embedding::DOUBLE[] AS e FROM embeddings WHERE vec_id = 0 AND embedding IS NOT NULL),
cands AS (
  SELECT e.vec_id AS doc_id, e.embedding::DOUBLE[] AS e FROM embeddings e
  WHERE e.vec_id IN (SELECT doc_id FROM documents) AND e.embedding IS NOT NULL),
scored AS (
  SELECT c.doc_id, list_dot_product(q.e, c.e) / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(c.e, c.e))) AS score
  FROM q JOIN cands c ON len(c.e) = len(q.e)
  WHERE list_dot_product(q.e, q.e) > 0 AND list_dot_product(c.e, c.e) > 0)
SELECT CAST(row_number() OVER (ORDER BY score DESC, s.doc_id) AS INTEGER) AS rank, s.doc_id, score,
       coalesce(d.source, '') || '/' || CAST(s.doc_id AS VARCHAR) AS title, d.text
FROM scored s JOIN documents d ON d.doc_id = s.doc_id
QUALIFY rank <= 5
