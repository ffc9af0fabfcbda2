-- Staged crawler documents parsed into bronze columns (DuckDB); malformed bodies give NULLs.
WITH d AS (
  SELECT line_no, collection, body,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
  FROM crawl_documents)
SELECT line_no, collection,
  CASE WHEN json_type(j, '$._id.$oid') = 'VARCHAR' THEN json_extract_string(j, '$._id.$oid') END AS doc_id,
  CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.product_id') AS BIGINT)
       WHEN json_type(j, '$.product_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.product_id'), '[0-9]+')
       THEN try_cast(json_extract_string(j, '$.product_id') AS BIGINT) END AS product_id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
  CASE WHEN json_type(j, '$.createdAt.$date') = 'VARCHAR'
       THEN strftime(timezone('UTC', try_cast(json_extract_string(j, '$.createdAt.$date') AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M:%S.%f') END AS createdAt,
  CASE WHEN json_type(j, '$.added_date') = 'VARCHAR' THEN json_extract_string(j, '$.added_date') END AS added_date,
  CASE WHEN json_type(j, '$.availability') = 'VARCHAR' THEN json_extract_string(j, '$.availability') END AS availability,
  CASE WHEN json_type(j, '$.review_stars') = 'VARCHAR' THEN json_extract_string(j, '$.review_stars') END AS review_stars,
  CASE WHEN json_type(j, '$.seller.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.seller.price') AS DOUBLE) END AS sellers_price,
  CASE WHEN json_type(j, '$.delivery.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.delivery.price') AS DOUBLE) END AS delivery_price,
  CASE WHEN j IS NULL THEN body END AS corrupt_record
FROM d
