-- Cosine score of every usable chunk vector against the smallest question id
-- that has a usable vector.
WITH qv AS (
  SELECT question_id, embedding AS e, embedded_at,
         max(embedded_at) OVER (PARTITION BY question_id) AS m
  FROM question_vectors),
questions_usable AS (
  SELECT question_id, e::DOUBLE[] AS e FROM qv WHERE embedded_at = m
  QUALIFY count(*) OVER (PARTITION BY question_id) = 1),
q AS (SELECT * FROM questions_usable WHERE e IS NOT NULL AND len(e) = 64
    AND list_bool_and(list_transform(e, lambda x: x IS NOT NULL AND NOT isnan(x)))
    AND list_bool_or(list_transform(e, lambda x: x <> 0))),
latest AS (
  SELECT chunk_id, embedding AS e FROM chunk_vectors
  QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY embedded_at DESC, vector_id DESC) = 1),
c AS (SELECT chunk_id, e::DOUBLE[] AS e FROM latest WHERE e IS NOT NULL AND len(e) = 64
    AND list_bool_and(list_transform(e, lambda x: x IS NOT NULL AND NOT isnan(x)))
    AND list_bool_or(list_transform(e, lambda x: x <> 0))),
one AS (SELECT * FROM q WHERE question_id = (SELECT min(question_id) FROM q))
SELECT c.chunk_id, list_dot_product(one.e, c.e) / (sqrt(list_dot_product(one.e, one.e)) * sqrt(list_dot_product(c.e, c.e))) AS score
FROM one CROSS JOIN c
