-- For each incomplete crawl: the first multiple of 100 never fetched with
-- HTTP 200, and the status of its latest request.
WITH crawls AS (
  SELECT crawl_id, min(space_key) AS space_key,
         coalesce(bool_or(http_status = 200 AND result_count = 0), false) AS complete
  FROM crawl_log GROUP BY crawl_id),
fetched AS (
  SELECT DISTINCT crawl_id, start_offset AS o FROM crawl_log
  WHERE http_status = 200 AND start_offset >= 0 AND start_offset % 100 = 0),
candidates AS (
  SELECT crawl_id, o + 100 AS o FROM fetched
  UNION SELECT crawl_id, 0 FROM crawls WHERE NOT complete),
resume AS (
  SELECT c.crawl_id, min(c.o) AS resume_offset FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.crawl_id = c.crawl_id AND f.o = c.o)
  GROUP BY c.crawl_id),
last AS (
  SELECT crawl_id, arg_max(http_status, (requested_at, request_id)) AS last_status
  FROM crawl_log GROUP BY crawl_id)
SELECT c.crawl_id, c.space_key, CAST(r.resume_offset AS BIGINT) AS resume_offset,
       CAST(l.last_status AS INTEGER) AS last_status
FROM crawls c JOIN resume r USING (crawl_id) JOIN last l USING (crawl_id)
WHERE NOT c.complete
