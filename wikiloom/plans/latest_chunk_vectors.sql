-- The current row per chunk id: latest embedded_at, then larger vector_id.
SELECT chunk_id, vector_id, model, dims, embedding, embedded_at
FROM chunk_vectors
QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY embedded_at DESC, vector_id DESC) = 1
