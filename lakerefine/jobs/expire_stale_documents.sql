WITH d AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j FROM crawl_documents),
t AS (SELECT *, CASE WHEN json_type(j, '$.createdAt.$date') = 'VARCHAR'
                     THEN timezone('UTC', try_cast(json_extract_string(j, '$.createdAt.$date') AS TIMESTAMPTZ)) END AS created FROM d)
SELECT line_no, exported_at, collection, body FROM t
WHERE created IS NULL OR created > TIMESTAMP '2022-06-01 00:00:00' - INTERVAL 259200 SECOND
