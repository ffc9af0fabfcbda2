WITH d AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j FROM crawl_documents),
t AS (SELECT line_no, CASE WHEN json_type(j, '$.createdAt.$date') = 'VARCHAR'
                           THEN try_cast(json_extract_string(j, '$.createdAt.$date') AS TIMESTAMPTZ) END AS created FROM d)
SELECT line_no, timezone('UTC', created) AS created_utc, timezone('America/Sao_Paulo', created) AS created_local
FROM t WHERE created IS NOT NULL
