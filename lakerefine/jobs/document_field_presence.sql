WITH d AS (
  SELECT collection, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j FROM crawl_documents),
f(field, expected) AS (VALUES ('_id', 'object'), ('product_id', 'integer'), ('title', 'text'), ('price', 'number'),
  ('createdAt', 'object'), ('added_date', 'text'), ('availability', 'text'), ('review_stars', 'text'),
  ('seller', 'object'), ('delivery', 'object'), ('tags', 'array')),
x AS (SELECT d.collection, f.field, f.expected, d.j, CASE WHEN d.j IS NOT NULL THEN json_type(d.j, '$."' || f.field || '"') END AS t FROM d, f)
SELECT collection, field, CAST(count_if(j IS NOT NULL) AS BIGINT) AS n_docs, CAST(count_if(t IS NOT NULL) AS BIGINT) AS n_present,
       CAST(coalesce(count_if(t = 'NULL'), 0) AS BIGINT) AS n_null,
       CAST(coalesce(count_if(t IS NOT NULL AND t <> 'NULL' AND NOT (
         (expected = 'integer' AND t IN ('BIGINT', 'UBIGINT')) OR (expected = 'number' AND t IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
         OR (expected = 'text' AND t = 'VARCHAR') OR (expected = 'object' AND t = 'OBJECT') OR (expected = 'array' AND t = 'ARRAY'))), 0) AS BIGINT) AS n_wrong_type
FROM x GROUP BY collection, field
UNION ALL
SELECT collection, '_malformed', CAST(count_if(j IS NULL) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM d GROUP BY collection
