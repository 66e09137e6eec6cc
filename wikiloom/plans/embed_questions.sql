-- The stand-in hashed bag-of-words vector of every non-null question.
WITH b AS (
  SELECT question_id,
         list_transform(regexp_extract_all(question, '[^ \t\r\n]+'),
                        lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT % 64) AS buckets
  FROM questions WHERE question IS NOT NULL)
SELECT question_id,
       list_transform(range(64), lambda k: CAST(len(list_filter(buckets, lambda x: x = k)) AS FLOAT)) AS embedding,
       'hashed-bow-64' AS model
FROM b
