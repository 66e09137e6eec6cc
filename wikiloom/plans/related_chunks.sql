-- For every usable chunk vector, its five most similar other chunks.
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
scored AS (
  SELECT a.chunk_id, b.chunk_id AS neighbor_id,
         list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS score
  FROM c a JOIN c b ON a.chunk_id <> b.chunk_id)
SELECT chunk_id,
       CAST(row_number() OVER (PARTITION BY chunk_id ORDER BY score DESC, neighbor_id) AS INTEGER) AS rank,
       neighbor_id, score
FROM scored QUALIFY rank <= 5
