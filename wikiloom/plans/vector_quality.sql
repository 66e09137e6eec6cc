-- Every landed vector with its length and first problem.
SELECT vector_id, chunk_id, CAST(len(embedding) AS INTEGER) AS length,
  CASE WHEN embedding IS NULL THEN 'null'
       WHEN len(embedding) <> dims THEN 'wrong_length'
       WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x))) THEN 'nan'
       WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
       ELSE 'ok' END AS problem
FROM chunk_vectors
