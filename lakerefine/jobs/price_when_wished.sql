WITH p AS (
  SELECT product_id, reference_date, min(price) AS price FROM silver
  WHERE product_id IS NOT NULL AND reference_date IS NOT NULL AND price > 0 GROUP BY 1, 2),
w AS (SELECT DISTINCT list_id, product_id, added_date FROM silver WHERE product_id IS NOT NULL AND added_date IS NOT NULL),
l AS (SELECT product_id, arg_max(price, reference_date) AS last_price FROM p GROUP BY 1),
a AS (
  SELECT w.list_id, w.product_id, w.added_date, max(p.reference_date) AS priced_at, arg_max(p.price, p.reference_date) AS wished_price
  FROM w LEFT JOIN p ON p.product_id = w.product_id AND CAST(p.reference_date AS DATE) <= w.added_date GROUP BY 1, 2, 3)
SELECT a.list_id, a.product_id, a.added_date, a.priced_at, a.wished_price, l.last_price,
       l.last_price / a.wished_price - 1 AS change_ratio
FROM a LEFT JOIN l ON l.product_id = a.product_id
